"""Tables with names, replaced by complete versions only.

Every named table has two folders.  A new version is written to the one that
its name does not lead to, and then the name moves there.  A write that stops
halfway leaves the name, and the version behind it, as they were.  The version
before stays stored until the next write, so nothing has to be deleted.

A name is a view in the session's catalog, which a shared metastore keeps for
all sessions.  A session that does not know a name yet starts a new pair of
folders, so it never writes over what other sessions read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from custlens.sources.lake import microsecond_timestamps

T_ = TypeVar("T_")


def in_parallel(tasks: dict[str, Callable[[], T_]]) -> dict[str, T_]:
    """Run independent Spark actions (one per table) as concurrent jobs.

    The scheduler interleaves their tasks, so small tables do not leave
    executor slots idle while a large one finishes.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _next_folder(root: str, name: str, used: str | None) -> str:
    """The partner of the folder in use, or the first of a new pair."""
    schema, table = name.split(".")
    home = f"{root.rstrip('/')}/named/{schema}/{table}/"
    if used and used.startswith(home):
        return used[:-1] + ("b" if used.endswith("a") else "a")
    return f"{home}{uuid.uuid4().hex}-a"


def current_folder(spark: SparkSession, name: str) -> str | None:
    """Where the version behind a name is stored; None if the name is unknown."""
    if not spark.catalog.tableExists(name):
        return None
    definition = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    return re.search(r"parquet\.`((?:[^`]|``)+)`", definition)[1].replace("``", "`")


def write_beside(df: DataFrame, root: str, name: str) -> str:
    """Write a new version next to the one in use; returns its folder."""
    folder = _next_folder(root, name, current_folder(df.sparkSession, name))
    with microsecond_timestamps(df.sparkSession):
        # Ids are random digits: zstd halves them, the default codec leaves them as they are.
        df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return folder


def write_all_beside(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write new versions of several tables side by side; returns each one's folder."""
    return in_parallel({name: (lambda df=df, name=name: write_beside(df, root, name)) for name, df in tables.items()})


def switch_names(spark: SparkSession, folders: dict[str, str]) -> None:
    """Let each name lead to the version in the given folder."""
    for schema in sorted({name.split(".")[0] for name in folders}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, folder in folders.items():
        path = folder.replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
