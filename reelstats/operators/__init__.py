"""DataFrame-to-DataFrame building blocks of the ratings analytics."""
