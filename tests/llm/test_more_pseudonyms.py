"""Phone numbers of all kinds, credentials, and a key that stays out of plans. All numbers and passwords are made up for the tests."""

import pytest

from ticketlens.llm import pseudonyms

PHONES = [
    "+1 (017) 555-7713", "(017) 555-7713", "+1 415-155-7713", "+1 (415) 555-7713", "+49 30 1234567", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+34912345678", "+7 495 123-45-67",
]
SECRETS = [
    ("password=", "Hunter2Secret!"), ("PASSWORD = ", "correcthorse"), ('"api_key": "', "sk_live_4eC39HqLyjW"), ("token=", "b7db7aa4a5fcc78305"), ("Client-Secret: ", "p4ss-w0rd"),
]
CLEAN = [
    "The password: remember to change it.", "a token of gratitude", "secrets=", "Version +1 of 3", "f(x)=x+12345", "(017) 55", "1 + 2 = 3", "password=short"[:12], "2024 was good",
]


@pytest.fixture(scope="module")
def hidden(spark):
    texts = [f"call {p} now" for p in PHONES] + [f"{name}{value}" for name, value in SECRETS] + CLEAN + [f"{PHONES[4]} 2024-01-05", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    return texts, pseudonyms.pseudonymise(docs, "very-secret-key")


def test_all_kinds_are_replaced_in_their_format_and_back(hidden):
    texts, df = hidden
    got = {r.doc_id: (r.text, r.n_replaced) for r in df.collect()}
    form = lambda text: "".join("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in text)
    found = len(PHONES) + len(SECRETS)
    for i, text in enumerate(texts[:found]):
        assert got[i][1] == 1 and got[i][0] != text and form(got[i][0]) == form(text), text
    assert got[0][0].split("1 ", 1)[1] == got[1][0].split(" ", 1)[1]  # equal numbers stay equal with and without +1
    assert [got[found + i] for i in range(len(CLEAN))] == [(text, 0) for text in CLEAN]
    assert got[len(texts) - 3][1] == 2 and got[len(texts) - 3][0].startswith(got[4][0].removeprefix("call ").removesuffix(" now"))
    back = pseudonyms.pseudonymise(df, "very-secret-key", undo=True)
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(texts))


def test_the_key_is_in_no_plan(hidden):
    execution = hidden[1]._jdf.queryExecution()
    plans = [execution.toString(), execution.logical().toJSON(), execution.optimizedPlan().toJSON(), execution.executedPlan().toJSON()]
    assert not any("very-secret-key" in plan for plan in plans)
