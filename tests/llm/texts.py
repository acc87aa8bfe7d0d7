"""Synthetic texts and helpers for the tests. Contains no real data."""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df, settings

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "schö ein ung ber lich ß ach".split(),
    "cc": "eau oi é que tre ment ç".split(),
    "dd": "до ми ра ско ва не".split(),
}
LANGUAGES = tuple(_SYLLABLES)

# Null, empty and whitespace-only strings, texts too short for an n-gram, and special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO  three",
    "a\x1cb\x85c\xa0d e   f",
    "É é İ ß 😀 😀 😀 😀\n\n😀 😀 😀 😀\n",
    "\x00 nul \x00",
    "it's <|endoftext|> we'll   see \n 12,345 !!",
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate space-separated random words in a synthetic language."""
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame; each extra column holds its own name."""
    docs_df = make_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    return docs_df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` with automatic broadcast joins disabled and return its shuffle write bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, the status store evicts skipped stages first. They wrote no shuffle data.
    retained_stages = []
    num_completed = sum(store.job(job.jobId).numCompletedStages() for job in jobs)
    for stage_id in stage_ids:
        with suppress(Py4JJavaError):
            retained_stages.append(store.lastStageAttempt(stage_id))
    assert (
        sum(stage.status().toString() == "COMPLETE" for stage in retained_stages)
        >= num_completed
    )
    return sum(stage.shuffleWriteBytes() for stage in retained_stages)
