import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.functions.numeric import lenient_double, round_half_even, shortest_text
from ticketlens.functions.replies import decode_reply, decoded, unfence_column
from ticketlens.functions.text import null_if_missing, primary_contact, strip_space
from ticketlens.functions.timeparse import lenient_timestamp
from ticketlens.operators.inference import call_model, ModelCallError, call_with_retries


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 100000), st.integers(1, 100000)), min_size=1, max_size=200))
def test_rounding_matches_python(spark, pairs):
    values = [n / d for n, d in pairs] + [-(n / d) for n, d in pairs]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (1, 2, 3):
        got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
        assert [repr(g) for g in got] == [repr(round(v, digits)) for v in values]


def test_rounding_edge_values(spark):
    df = spark.createDataFrame([(1 / 16,), (1 / 80,), (1 / 2000,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 3)).collect()] == [0.062, 0.013, 0.001, None]


def test_shortest_text(spark):
    df = spark.createDataFrame([(28.0,), (1.5,), (21.43,), (12345678.5,), (None,)], "x double")
    assert [r[0] for r in df.select(shortest_text("x")).collect()] == ["28.0", "1.5", "21.43", "12345678.5", "nan"]


def test_primary_contact(spark):
    cases = ["Kim; Lee (primary)", "Kim; Ray", "Lee (Primary)", "; Kim", "", "A;B", "  Ann (PRIMARY) (primary) ; Bo"]
    df = spark.createDataFrame([(c,) for c in cases], "r string")
    got = [r[0] for r in df.select(primary_contact("r")).collect()]
    assert got == ["Lee", "Kim", "Lee (Primary)", "", "", "A", "Ann (PRIMARY)"]


def test_strip_and_tokens(spark):
    # invented cell values covering non-breaking and separator spaces
    cells = ["  Acme\x1c", "N/A", "", "  ", "nan", "x"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    stripped = [r[0] for r in df.select(strip_space("c")).collect()]
    assert stripped == ["Acme", "N/A", "", "", "nan", "x"]
    nulled = [r[0] for r in df.select(null_if_missing("c")).collect()]
    assert nulled == ["  Acme\x1c", None, None, "  ", None, "x"]


def test_lenient_numbers_and_dates(spark):
    hours = ["1.5", " 2.5 ", "abc", "1,200", None, "-3", ".5"]
    df = spark.createDataFrame([(h,) for h in hours], "h string")
    assert [r[0] for r in df.select(lenient_double("h")).collect()] == [1.5, 2.5, 0.0, 0.0, 0.0, -3.0, 0.5]
    dates = ["04/01/2026 11:00 PM", "2026-04-01 23:00:00", "4/1/2026 23:00", "2026-04-01", "TBD", "not a date"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(lenient_timestamp("d")).collect()]
    assert got == [dt.datetime(2026, 4, 1, 23, 0)] * 3 + [dt.datetime(2026, 4, 1), None, None]


def test_reply_decoding_rules():
    # made-up model replies
    bare = json.dumps({"priority": "high", "estimated_monthly_tickets_prevented": 4})
    assert decode_reply(bare)["estimate"] == 4
    assert not decode_reply("Sure:\n" + bare)["parsed"]
    assert not decode_reply("```" + bare + "```")["parsed"]
    assert not decode_reply(bare + " trailing")["parsed"]
    empty = decode_reply("{}")
    assert (empty["recommendation_type"], empty["priority"], empty["estimate"], empty["truthy"]) == (
        "process_change", "medium", 0, False,
    )
    for value, expected in [(3.7, 3), ("6", 6), (" -2 ", -2), (True, 1)]:
        assert decode_reply(json.dumps({"estimated_monthly_tickets_prevented": value}))["estimate"] == expected
    for value in [None, "~6", "6.0", [1]]:
        out = decode_reply(json.dumps({"estimated_monthly_tickets_prevented": value}))
        assert (out["estimate"], out["converted"]) == (None, False)
    assert decode_reply(json.dumps({"priority": None}))["priority"] is None
    assert decode_reply(json.dumps({"priority": 1}))["priority"] == "1"


def test_odd_replies_keep_the_others_going(spark):
    # made-up model replies: half a surrogate pair, endless integers, constants that JSON lacks
    key = "estimated_monthly_tickets_prevented"
    texts = [
        '{"root_cause": "x\\ud800y"}', '{"%s": "%s"}' % (key, "9" * 5000), '{"%s": %s}' % (key, "9" * 5000),
        '{"%s": NaN}' % key, '{"%s": 5}' % key, None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", decoded("t").alias("d")).orderBy("n")
    got = [(r.d.parsed, r.d.converted, r.d.estimate) for r in df.collect()]
    assert got == [(True, True, 0), (True, False, None), (True, False, None), (False, False, None), (True, True, 5), (None, None, None)]
    assert df.first().d.root_cause == "x\ufffdy"


def test_fences_come_off(spark):
    texts = ["  ```json\n{\"a\": 1}\n```  ", "```\n{}", "```{}```", "plain", "```\r\nx\r\n```"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(unfence_column("t")).collect()] == ['{"a": 1}', "{}", "", "plain", "x"]
    assert [r[0] for r in df.select(decoded("t")["parsed"]).collect()] == [True, True, False, False, False]
    assert [r[0] for r in df.select(decoded("t", fenced=False)["parsed"]).collect()] == [False] * 5


def test_a_fault_of_the_model_function_costs_one_prompt(spark):
    def model(system, prompt, temperature, max_tokens):
        return {"good": "fine"}[prompt]

    prompts = spark.createDataFrame([("good",), ("bad",)], "prompt string")
    rows = {r.prompt: r for r in call_model(prompts, model, None, concurrency=1).collect()}
    assert rows["good"].reply == "fine"
    assert (rows["bad"].reply, rows["bad"].attempts) == (None, 1)
    assert "KeyError" in rows["bad"].error


def test_retry_rules():
    def scripted(outcomes):
        it = iter(outcomes)

        def model(system, prompt, temperature, max_tokens):
            step = next(it)
            if isinstance(step, int):
                raise ModelCallError(step)
            return step

        return model

    def no_wait(_):
        return None

    def pow2(attempt):
        return float(2**attempt)

    args = (None, "p", 0.2, 10, 3, no_wait, pow2)
    assert call_with_retries(scripted([429, "ok"]), *args)[:3] == ("ok", 200, 2)
    assert call_with_retries(scripted([503, 503, 503]), *args)[:3] == (None, 503, 3)
    assert call_with_retries(scripted([401]), *args)[:3] == (None, 401, 1)
