"""The library can be imported before a Spark session exists."""

import os
import pkgutil
import subprocess
import sys

import aerosent


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(aerosent.__path__, "aerosent.")]
    root = os.path.dirname(os.path.dirname(aerosent.__file__))
    code = f"import importlib\nfor name in {names!r}: importlib.import_module(name)"
    subprocess.run([sys.executable, "-c", code], cwd=root, check=True, timeout=120)
