"""What travels through joins and exchanges."""

from ticketlens.plans import evidence


def test_sampling_moves_no_descriptions(spark, sf_small):
    sample = evidence.representative_sample(spark, sf_small)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    uses = [line for line in plan.splitlines() if "description#" in line]
    assert uses and all("Project" in line or "Relation" in line for line in uses)
    assert not any("Join" in line or "Aggregate" in line or "Window" in line for line in uses)
