"""Small helpers for building column expressions and intermediate tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import run_dir


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``frame``."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once to the shared folder and read from there: later uses do not compute it again."""
    folder = run_dir(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
