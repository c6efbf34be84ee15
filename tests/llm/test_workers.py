from __future__ import annotations

import weakref
import zipfile

from wattshed.llm import workers
from wattshed.session import short_lived_scratch


def test_library_zip_survives_scratch_cleanup_for_replacement_executors(
    spark, monkeypatch
):
    py_files = []
    monkeypatch.setattr(workers, "_SUPPLIED", weakref.WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    with short_lived_scratch():
        workers.prepare_workers(spark)
    with zipfile.ZipFile(py_files[0]) as archive:
        assert "wattshed/llm/workers.py" in archive.namelist()
