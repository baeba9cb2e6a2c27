"""Physical plans: tagging, star and song plays stay in the JVM."""

from __future__ import annotations

from starling.operators import entities
from starling.plans import news, songplay
from starling.sources import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_tagging_and_star_stay_in_the_jvm(spark, tiny):
    titles = news.merged_titles(spark, tiny)
    tagged = entities.tag_entities_dictionary(titles, raw.gazetteer(spark, tiny))
    plans = [_plan(tagged), _plan(news.monthly_top_entities(spark, tiny)), _plan(songplay.songplays_fact(spark, tiny))]
    for plan in plans:
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plans[0] or "BroadcastExchange" in plans[0]
