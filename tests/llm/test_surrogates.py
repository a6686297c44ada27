"""Surrogates for personal data. All names, numbers, addresses and secrets here are made up for the test."""

import re
import time

from tickvault.llm import surrogates
from tickvault.llm.surrogates import assign_surrogates, entities_of, luhn_digit, replace_personal_data

KEY = b"only for tests"
TEXTS = [
    "Write to Anna.Lee@mail.example.com or call +1 (325) 555-8094, from 10.1.2.3.",
    "anna.lee@mail.example.com; +1 325-555-8094; card 4111 1111 1111 1111, not 12345",
    'token = "b64b244acde2e3b0aa8f051af1e2" by Mrs Maria Weber and Mr. Weber, Herr WEBER',
    "Госпожа Анна Иванова said nothing. Version 1.2.3, 2024-01-15, page 17.",
    None, "", "The plain text of a clean page stays as it is.", "x " * 50_000 + "a@b.org",
]


def test_types_formats_and_coreference(spark):
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in replace_personal_data(spark, table, KEY).collect()}
    assert [got[i][1] for i in range(8)] == [3, 3, 5, 2, 0, 0, 0, 1]
    assert [got[i][0] for i in (4, 5, 6)] == TEXTS[4:7]
    for text in (got[i][0] for i in range(4)):
        assert not re.search(r"(?i)anna|lee@|555|8094|10\.1\.2\.3|1111|b64b|maria|weber|иванова", text), text
    first = re.fullmatch(r"Write to ([A-Z][a-z]+\.[A-Z][a-z]+@\w+\.\w+\.com) or call \+1 \((\d{3})\) (\d{3}-\d{4}), from [\d.]+\.", got[0][0])
    second = re.fullmatch(r"(\S+); \+1 (\d{3})-(\d{3}-\d{4}); card ((?:\d{4} ?){4}), not 12345", got[1][0])
    assert first[1].lower() == second[1] and first.groups()[1:] == second.groups()[1:3]
    card = second[4].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    names = re.search(r'"[0-9a-f]{28}" by Mrs (\w+na) (\w+) and Mr\. (\w+), Herr (\w+)$', got[2][0])
    assert names[2] == names[3] == names[4].capitalize() and names[4].isupper()
    assert re.match(r"Госпожа [А-Я][а-я]+на [А-Я][а-я]+ров said nothing. Version 1.2.3, 2024-01-15, page 17.", got[3][0])
    assert replace_personal_data(spark, table.limit(0), KEY).collect() == []


def test_names_are_replaced_wherever_the_text_repeats_them(spark):
    text = "Smith waited. Mr John Smith's car came; John-Paul and SMITH saw Smith’s smithy, a smith, Smithson and Smith@mail.example.com. Mrs Smith-Lee, Lee"
    got = replace_personal_data(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), KEY).first()
    pattern = (
        r"(\w+) waited\. Mr (\w+) (\w+)'s car came; (\w+)-Paul and (\w+) saw (\w+)’s smithy, a smith, Smithson and "
        r"[A-Z][a-z]{4}@\w+\.\w+\.com\. Mrs (\w+), Lee"
    )
    surname, given, *others = re.fullmatch(pattern, got.text).groups()
    assert others[:4] == [surname, given, surname.upper(), surname] and got.n_replaced == 8
    assert "Smith" not in (surname, given) and surname != given


def test_shared_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate_of", lambda kind, entity, key, attempt: f"{int(entity) * 7 % (5 + 9 * attempt)}")
    table = spark.createDataFrame([("id", str(i)) for i in range(3, 20)] * 2, "kind string, entity string")
    rows = assign_surrogates(spark, table, KEY).collect()
    given = {r.surrogate for r in rows}
    assert len(rows) == len(given) == 17 and not given & {str(i) for i in range(3, 20)}


def test_secrets_are_found_after_words_in_any_case():
    secret = "kVbnQwErTyUiOp"
    for before in ("API_KEY=", "Password: ", "TOKEN=", "api_key=", "apiKey: '", '"Secret": "', "api-key = "):
        assert [e[:2] for e in entities_of(before + secret)] == [("secret", secret)], before


def test_ordinary_numbers_and_words_are_left_alone():
    for text in ("in 1999 and 2024-05-06 12:30", "sum 1,234,567.89", "Mr and Mrs", "the token of trust", "v1.2.3.4.5", "@home"):
        assert not list(entities_of(text)), text


def test_a_million_characters_without_a_space_take_no_time():
    start = time.perf_counter()
    assert list(entities_of("token " + "aB3_" * 250_000)) == []
    assert time.perf_counter() - start < 5
