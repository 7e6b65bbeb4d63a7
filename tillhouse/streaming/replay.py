"""Backfill a streaming job by replaying a stored table as a series of deliveries."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.draws import uniform_index
from tillhouse.functions.numbers import integer_divide
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import create_session_folder
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import StreamJob

# Spark ignores folders whose names start with an underscore.
_HELD_BACK = "_held_back"


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 6, "0")


def assign_delivery_by_key(key_col: str, num_deliveries: int) -> Column:
    """Return a delivery label for each row based on its key, independent of its date."""
    return _zero_pad(uniform_index(key_col, num_deliveries))


def assign_delivery_by_date(
    df: DataFrame, timestamp_col: str, num_deliveries: int
) -> Column:
    """Return a delivery label for each row by splitting the date range into equal intervals."""
    day = F.unix_date(day_of(timestamp_col))
    min_day, max_day = df.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    return _zero_pad(
        integer_divide((day - min_day) * num_deliveries, max_day - min_day + 1)
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    delivery_col: Column,
    root: str | None = None,
    per_run: int = 1,
) -> Store:
    """Replay all of ``df`` through a streaming job and return the resulting store.

    Deliveries arrive in name order, ``per_run`` at a time. The stream stops between runs and
    resumes from its checkpoint, like a scheduled job. Live deliveries can then be added to the
    store's ``landing`` subfolder. Without ``root``, the store is deleted on application exit.

    Calling this again with the same ``root`` resumes the replay. Raises ``ValueError`` if the store
    was not created by the same replay.
    """
    spark = df.sparkSession
    store = Store(spark, root or create_session_folder(spark, "stream"))
    landing = Folder(spark, f"{store.root}/landing")
    replay_id = sha256(
        str([job.update.__qualname__, *sorted(df.inputFiles())]).encode()
    ).hexdigest()

    def process_available() -> None:
        job.start(spark, landing.path, store.root).awaitTermination()

    if not store.version:
        staging_dir = f"{_HELD_BACK}_{uuid4().hex}"
        writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
        writer.parquet(f"{landing.path}/{staging_dir}")
        store.commit({}, replay=replay_id, held_back=staging_dir)
    elif store.notes.get("replay") == replay_id:
        process_available()
    else:
        raise ValueError(
            f"{store.root} holds other tables; a replay could count rows twice"
        )

    staging_dir = store.notes["held_back"]
    pending_deliveries = Folder(spark, f"{landing.path}/{staging_dir}").names()
    for start in range(0, len(pending_deliveries), per_run):
        for name in pending_deliveries[start : start + per_run]:
            landing.rename(f"{staging_dir}/{name}", name)
        process_available()
    return Store(spark, store.root)
