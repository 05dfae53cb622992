"""Text expressions and storage helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.workspace import job_folder, shared_root

#: Separators between the words of the plain white-space rule (blank, tab to carriage return).
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between runs of ``separator``; none for null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs
    a read and later steps don't repeat the work."""
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a compressed table of its own."""
    path = job_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
