"""The library and its tests stand on their own."""

from __future__ import annotations

import ast
import importlib
import pathlib
import pkgutil

import reelstats

ROOT = pathlib.Path(reelstats.__file__).resolve().parent.parent


def _imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(alias.name.split(".")[0] for alias in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_library_module_imports():
    for info in pkgutil.walk_packages(reelstats.__path__, "reelstats."):
        importlib.import_module(info.name)
