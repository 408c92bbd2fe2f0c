"""The streaming stay-profile chain: every stage's folder equals its batch definition."""

from __future__ import annotations

import contextlib
import io

import pytest

from innsight.plans.reference_sql import reference_sql
from innsight.plans.stay_chain import StayChain
from innsight.streaming import stays as ss
from innsight.streaming.runner import run_to_end, session_settings
from innsight.streaming.weather import read_published_daily

from conftest import duck, rows, sql_rows


@pytest.fixture(scope="module")
def chain(spark, sf0001):
    c = StayChain(spark, sf0001, files_per_trigger=2)
    c.merged()
    return c


@pytest.mark.parametrize("stage,name", [
    ("clean", "clean_bookings"),
    ("daily_weather", "daily_weather"),
    ("hotel_weather", "hotel_weather"),
    ("enriched", "enriched_bookings"),
])
def test_stage_equals_reference(chain, sf0001, stage, name):
    df = getattr(chain, stage)()
    assert rows(df) == sql_rows(duck(sf0001), reference_sql()[name], df.columns)


def test_published_daily_messages(chain, spark, sf0001):
    msgs = read_published_daily(spark, chain.daily_topic)
    assert {r.batch_id for r in msgs.collect()} and len({r.batch_id for r in msgs.collect()}) == 1
    assert all(r.key == r.geoHash for r in msgs.collect())
    daily = msgs.select("weatherDate", "geoHash", "averageTemperature")
    assert rows(daily) == sql_rows(duck(sf0001), reference_sql()["daily_weather"], daily.columns)


def test_static_side_is_not_shuffled_per_micro_batch(chain, spark):
    """With broadcasting off, the sort-merge join shuffles only the streaming side."""
    static = chain.static_side(chain.hotel_weather(), "hotel_weather_plan", ["idPk", "weatherDate"])
    clean = ss.clean_bookings_stream(spark, chain.path("clean_bookings"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        q = ss.start_enriched(spark, clean, static, chain.checkpoint("enriched_plan"), chain.path("enriched_plan"))
    run_to_end(q)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        q.explain()
    exchanges = [line for line in out.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("idPk" not in line for line in exchanges)
