"""Non-recursive directory listings as DataFrames.

Spark's built-in readers are unsuitable: they skip empty files and recurse into subdirectories.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.times import epoch_to_utc_ntz
from daylake.sources.storage import Location, ScratchDir, escape_glob


def list_folder(folder: Location, cache_dir: Location | None = None) -> DataFrame:
    """Return ``name``, ``is_directory``, ``size_bytes`` and ``modified_at`` (UTC) for each entry.

    Multi-page listings are spilled to Parquet one page at a time. If ``cache_dir`` is set, they are
    cached there and reused without relisting as long as the entry names are unchanged.
    """
    modified_at = epoch_to_utc_ntz(F.expr("modified_ms DIV 1000"))
    return (
        _list_entries(folder, cache_dir)
        .withColumn("modified_at", modified_at)
        .drop("modified_ms")
    )


def _list_entries(folder: Location, cache_dir: Location | None) -> DataFrame:
    spark = folder.spark
    pointer_file = cache_dir and cache_dir / folder.stamp()
    if pointer_file and (cached_name := pointer_file.read_text()):
        return spark.read.parquet(escape_glob(f"{cache_dir}/{cached_name}"))
    pages = (spark.createDataFrame(page) for page in folder.listing())
    first_page = next(pages)
    second_page = next(pages, None)
    if second_page is None:
        return first_page
    spill_dir = ScratchDir(spark, "listing", cache_dir).folder
    for page in chain([first_page, second_page], pages):
        page.coalesce(1).write.mode("append").parquet(spill_dir.path)
    if pointer_file:
        pointer_file.write_text(spill_dir.path.rpartition("/")[2])
    return spark.read.parquet(escape_glob(spill_dir.path))
