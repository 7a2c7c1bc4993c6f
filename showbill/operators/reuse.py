"""Storing a DataFrame that several downstream branches or later rounds read.

Parsing HTML is the expensive step of every listing job, so a parsed result
that feeds more than one branch (kept rows and rejects, per-page counts and
the rows they index) is written once.  Iterative algorithms store each round,
which keeps their plans one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from showbill.session import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored rows.

    They survive the loss of the executors that computed them.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
