"""Deduplication of messages resent by producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.schemas import MESSAGE_KEY

_NUM_SHARDS = 256


def drop_resent(messages: DataFrame) -> DataFrame:
    """Return one message per distinct key and non-null value, however far apart the duplicates arrive.

    State holds a digest per message instead of the payload. There is no watermark, since a retry may arrive at
    any time. Spark does not deduplicate before the shuffle, so a producer stuck in a retry loop would overload
    one task. To avoid that skew, messages are deduplicated within salted shards first and then across shards.
    """
    return (
        messages.filter("msg_value IS NOT NULL")
        .withColumns(
            {
                "_digest": F.unhex(F.sha2("msg_value", 256)),
                "_lane": F.pmod(F.hash(*MESSAGE_KEY), F.lit(_NUM_SHARDS)),
            }
        )
        .dropDuplicates(["msg_key", "_digest", "_lane"])
        .dropDuplicates(["msg_key", "_digest"])
        .select(*messages.columns)
    )
