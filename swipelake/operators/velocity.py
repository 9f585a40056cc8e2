"""How busy a card was just before each of its transactions.

A sliding window frame is summed anew for every row, which is quadratic for a busy card. Instead
each transaction becomes a few events on its card's timeline: it enters the trailing periods
when it happens and leaves them an hour and a day later. Running sums over these events give the
content of the periods at any moment, in one sorted pass.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, when

from swipelake.functions.clock import MICROS_PER_SECOND, epoch_micros, to_micros
from swipelake.functions.measures import flag
from swipelake.functions.money import amount_from_parts, split_amount
from swipelake.operators.features import filter_timestamped
from swipelake.scaling.ordered import MaxBefore, OrderedRows, SumBefore
from swipelake.scaling.staging import stage
from swipelake.schema import TIME

_HOUR_MICROS = to_micros(timedelta(hours=1))
_DAY_MICROS = to_micros(timedelta(hours=24))

# Events at one instant sort in this order. Looking comes first, so a transaction sees nothing
# of its own instant and still sees what lies exactly an hour or a day back.
_LOOK, _ENTER, _LEAVE_HOUR, _LEAVE_DAY, _KEEP_MERCHANT = range(5)

# How long after a visit each event takes place.
_EVENT_OFFSETS = {
    _LOOK: 0,
    _ENTER: 0,
    _LEAVE_HOUR: _HOUR_MICROS,
    _LEAVE_DAY: _DAY_MICROS,
    _KEEP_MERCHANT: _DAY_MICROS,
}


def card_velocity(silver: DataFrame) -> DataFrame:
    """Counts, amount and different merchants of the card's last hour and day, per transaction.

    Only strictly earlier rows count. Rows without a card or a time are left out.
    """
    in_day = _event_flag(_ENTER) - _event_flag(_LEAVE_DAY)
    swept = OrderedRows.of(
        _build_card_events(silver), ["cc_num"], ["at", "event", "trans_id"]
    ).accumulate(
        count_1h=SumBefore(_event_flag(_ENTER) - _event_flag(_LEAVE_HOUR)),
        count_24h=SumBefore(in_day),
        merchants_24h=SumBefore("merchant_change"),
        last_at=MaxBefore(when(col("event") == _ENTER, col("at"))),
        **{
            name: SumBefore(in_day * part) for name, part in split_amount("amt").items()
        },
    )
    return swept.rows.filter(col("event") == _LOOK).select(
        "trans_id",
        "cc_num",
        "count_1h",
        "count_24h",
        F.round(amount_from_parts(), 2).alias("amount_24h"),
        "merchants_24h",
        ((col("at") - col("last_at")) / MICROS_PER_SECOND).alias(
            "seconds_since_previous"
        ),
    )


def _event_flag(event: int) -> Column:
    return flag(col("event") == event)


def _build_card_events(silver: DataFrame) -> DataFrame:
    """The timeline of every card.

    A merchant must count once however often it was visited. So a visit within a day of the
    previous one adds the merchant not when it enters, but at the moment the previous one leaves.
    """
    rows = filter_timestamped(silver, "cc_num").select(
        "trans_id", "cc_num", "merchant", "amt", epoch_micros(col(TIME)).alias("at")
    )
    at, last_visit = col("at"), col("last_visit")
    visits = stage(
        OrderedRows.of(rows, ["cc_num", "merchant"], ["at", "trans_id"])
        .accumulate(last_visit=MaxBefore("at"))
        .rows.withColumn("last_visit", when(at - last_visit < _DAY_MICROS, last_visit))
        .withColumn("merchant", flag(col("merchant").isNotNull()))
    )
    is_return = last_visit.isNotNull()
    event = col("event")
    events = visits.frame.withColumn("event", explode(lit(list(_EVENT_OFFSETS))))
    start = when(event == _KEEP_MERCHANT, last_visit).otherwise(at)
    adds_merchant = when(is_return, _event_flag(_KEEP_MERCHANT)).otherwise(
        _event_flag(_ENTER)
    )
    return events.filter(start.isNotNull()).select(
        "trans_id",
        "cc_num",
        "amt",
        event,
        (start + get(lit(list(_EVENT_OFFSETS.values())), event)).alias("at"),
        (col("merchant") * (adds_merchant - _event_flag(_LEAVE_DAY))).alias(
            "merchant_change"
        ),
    )
