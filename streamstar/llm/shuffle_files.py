"""Free the disk that finished steps of a long job still hold."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame


def settled(table: DataFrame) -> DataFrame:
    """``table`` written to the shared checkpoint folder, without the shuffle files behind it.

    Spark deletes shuffle files once the driver's garbage collector finds that
    no plan refers to them. A job of many steps may fill the disks long before
    that happens by itself, so it is asked for here.
    """
    table = table.checkpoint()
    gc.collect()
    table.sparkSession.sparkContext._jvm.System.gc()
    return table
