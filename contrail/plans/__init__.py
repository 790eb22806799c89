"""Named queries over a data folder: each is a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations
