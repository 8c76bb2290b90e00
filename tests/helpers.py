"""Small helpers for tests that build their own input files."""

from __future__ import annotations

import glob
import os


def write_files(folder: str, files: dict) -> str:
    """Write ``{relative name: text}`` as raw files under ``folder`` (bytes kept exactly)."""
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    return folder


def read_output_lines(folder: str) -> list[str]:
    """Lines of a Spark text output folder, part files in name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out
