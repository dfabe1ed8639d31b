"""Patterns whose tickets carry no date, and prompts built from sparse facts."""

import json

from pyspark.sql import functions as F

from ticketlens.operators import evidence
from ticketlens.operators.detect import detect_patterns
from ticketlens.sources.tables import TICKETS


def test_undated_pattern_has_neither_age_nor_rate(spark):
    rows = [(f"T{i}", "t", "d", "Acme", "Lee", None, None, 0.0, 0.0, "", "Printer", None) for i in range(3)]
    found = detect_patterns(spark.createDataFrame(rows, TICKETS)).where("pattern_type = 'recurring_issue'").first()
    assert (found.ticket_count, found.cluster_age_days, found.recurrence_rate) == (3, None, None)
    assert found.account_noise_ratio == 1.0


def test_prompt_holds_the_facts_that_exist(spark):
    row = spark.range(1).select(
        F.lit("repeat_contact").alias("pattern_type"), F.lit("Acme").alias("account"), F.lit("(multiple)").alias("issue_type"),
        F.lit("Lee").alias("contact"), F.lit(None).cast("date").alias("burst_date"), F.lit(4).alias("ticket_count"),
        F.lit(0.5).alias("account_noise_ratio"), F.lit(2).alias("unique_contacts"), F.lit(None).cast("double").alias("recurrence_rate"),
        F.lit(None).cast("int").alias("cluster_age_days"), F.lit("1 of 4").alias("shown"),
        F.array(F.struct(F.lit("T1").alias("ticket_number"), F.lit("Jam").alias("title"))).alias("evidence"),
        F.array(F.struct(F.lit("Printer").alias("label"), F.lit(4).alias("n"))).alias("breakdown"),
    )
    facts = json.loads(row.select(evidence.prompt_text(row)).first()[0])
    assert facts == {
        "pattern": {"pattern_type": "repeat_contact", "account": "Acme", "issue_type": "(multiple)", "contact": "Lee"},
        "size": {"ticket_count": 4, "account_noise_ratio": 0.5, "unique_contacts": 2},
        "sample": {"shown": "1 of 4", "evidence": [{"ticket_number": "T1", "title": "Jam"}]},
        "breakdown": {"Printer": 4},
    }
