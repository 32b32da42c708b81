"""Surrogates for invented personal data: form, distinctness and coreference."""

from __future__ import annotations

import ipaddress
import random
import re
import time

import pytest

from linewise.llm import surrogates as su

KEY = b"test"
# Everything personal in these texts is made up for the test.
TEXTS = [
    "Write to Anna.Lee@Mail.example.org or anna.lee@mail.example.org!!",
    "Call +1 (499) 555-6503 or +1 499 555 6503, from 10.20.30.40.",
    "Card 4539 1488 0343 6467, secret = \"1eb9c654e721b4f812088970e66a6345cee33dd6\"",
    "Mrs. Miller met Mr Miller, г-жа Иванова and Frau MILLER. SSN 123-45-6789.",
]
CLEAN = ["Version 2.0. of 2024-01-02 12:30, page 1.2.3.4.5, 100,000 items", "a+b@c", "", "Mr president",
         "12345678 and 1.5 at 50%", "commit message with-many-dashes-but-no-digits-in-it-at-all"]


@pytest.mark.parametrize("text", TEXTS)
def test_nothing_personal_is_left(text):
    replaced, found = su.replace_entities(text, KEY)
    assert found >= 2 and replaced == su.replace_entities(text, KEY)[0]
    assert not {v for *_, v in su.find_entities(text)} & {v for *_, v in su.find_entities(replaced)}
    assert re.sub(r"\w", "x", replaced).count(" ") == text.count(" ")
    assert replaced != su.replace_entities(text, b"other key")[0]


@pytest.mark.parametrize("text", CLEAN)
def test_clean_texts_stay(text):
    assert su.replace_entities(text, KEY) == (text, 0)


def test_parts_of_a_name_follow_it():
    # Invented people.
    text = "Then Smith came. Mr John Smith met Smith. Mr Smith left; Dr SMITH and Smithson stayed."
    made = su.replace_entities(text, KEY)[0]
    early, first, last, bare, titled, loud = re.fullmatch(
        r"Then (\w+) came\. Mr (\w+) (\w+) met (\w+)\. Mr (\w+) left; Dr (\w+) and Smithson stayed\.", made).groups()
    assert {early, bare, titled, loud.capitalize()} == {last} and first != last != "Smith" and loud.isupper()
    irish = su.replace_entities("Mr O'Brien and Dr Jane Doe", KEY)[0]
    assert re.fullmatch(r"Mr [A-Z]'[A-Z][a-z]+ and Dr [A-Z]\w+ [A-Z]\w+", irish) and "Doe" not in irish


def test_names_keep_their_script():
    # Invented people.
    greek = su.replace_entities("Ο κύριος Παπαδόπουλος και η κυρία Νίκου. Παπαδόπουλος!", KEY)[0]
    man, lady, again = re.fullmatch(r"Ο κύριος ([Α-ω]+) και η κυρία ([Α-ω]+α)\. ([Α-ω]+)!", greek).groups()
    assert man == again != "Παπαδόπουλος" and lady != "Νίκου"
    chinese = su.replace_entities("昨天王小明先生来了。王小明走了，李女士没走。", KEY)[0]
    man, again, lady = re.fullmatch("昨天(.{3})先生来了。(.{3})走了，(.)女士没走。", chinese).groups()
    assert man == again != "王小明" and lady != "李" and man[0] in su.FAMILY_NAMES


def test_accounts_and_long_addresses():
    # Published sample numbers.
    made = su.replace_entities("IBAN DE89 3704 0044 0532 0130 00 at 2001:db8::8a2e:370:7334, 12:30:45", KEY)[0]
    iban, address = re.fullmatch(r"IBAN (DE\d\d(?: \d{4}){4} \d\d) at (\S+), 12:30:45", made).groups()
    digits = iban.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1
    assert ipaddress.ip_address(address) != ipaddress.ip_address("2001:db8::8a2e:370:7334")
    long = "x" * 300 + "@example.org"
    assert su.replace_entities(f"to {long} now", KEY)[1] == 1


def test_long_unbroken_text_takes_linear_time():
    for piece in ("a.", "a-", "1.", "a1-", "Mr"):
        begun = time.process_time()
        su.replace_entities(piece * 100_000, KEY)
        assert time.process_time() - begun < 5, piece


def test_form_is_kept():
    mail, phone, card, names = (su.replace_entities(t, KEY)[0] for t in TEXTS)
    first, second = re.findall(r"\S+@[\w.]+\w", mail)
    assert first.lower() == second.lower() and first.endswith(".org")
    a, b = re.search(r"(\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d \d{3} \d{3} \d{4})", phone).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b)
    ipaddress.ip_address(re.search(r"from (\S+)\.$", phone)[1])
    digits = re.sub(r"\D", "", re.search(r"Card ([\d ]{19}),", card)[1])
    assert su._check_digit(digits[:-1]) == digits[-1]
    lady, man, russian, loud = re.search(r"Mrs\. (\w+) met Mr (\w+), г-жа (\w+) and Frau (\w+)\.", names).groups()
    assert lady.endswith("a") and man[-1] not in "aeiou" and re.fullmatch("[А-я]+а", russian)
    assert loud == lady.upper()


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    # Two-digit "cards" leave room for clashes only; drawing again must part them.
    values = [f"{i:02d}" for i in range(0, 60)]
    entities = spark.createDataFrame([("ssn", v) for v in values], "kind string, value string")
    again = {(r.kind, r.value): r.draw for r in su.redrawn(entities.limit(20), KEY).collect()}
    made = [su.surrogate(KEY, "ssn", v, again.get(("ssn", v), 0)) for v in values[:20]]
    assert again and len(set(made)) == 20 and not set(made) & set(values[:20])


@pytest.mark.parametrize(("kind", "values"), [
    ("email", [f"{a}@{b}.co" for a in "abcdef" for b in "abcdef"]),  # as many as there are of this form
    ("name-m", [f"{a}{b}" for a in "BCDFGHJKLM" for b in "aeiou"])])
def test_short_forms_do_not_run_out(spark, kind, values):
    entities = spark.createDataFrame([(kind, v) for v in values], "kind string, value string")
    again = {r.value: r.draw for r in su.redrawn(entities, KEY).collect()}
    made = {su.surrogate(KEY, kind, v, again.get(v, 0)) for v in values}
    assert len(made) == len(values) and not made & set(values)


def test_a_table_of_documents(spark):
    rows = list(enumerate(TEXTS + CLEAN)) + [(50, None), (None, TEXTS[0]), (0, TEXTS[0]), (51, "x " * 300_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, entities string")
    found = su.replace_personal_data(docs, KEY)
    assert found.columns == docs.columns
    expected = [(str(i), *su.replace_entities(t, KEY)) for i, t in rows]
    assert sorted((str(r.doc_id), str(r.text), r.entities) for r in found.collect()) \
        == sorted((i, str(t), n) for i, t, n in expected)
    assert su.replace_personal_data(docs.limit(0), KEY).collect() == []


def test_surrogates_are_distinct_and_consistent_across_documents(spark):
    # Invented people, each in several documents.
    draw = random.Random(4)
    people = sorted({"".join(draw.choice(g) for g in ("BDKLMR", "aeiou", "lmnrst")) for _ in range(150)})
    texts = [f"Mr {a} met Mr {b}. {a} left." for a, b in (draw.sample(people, 2) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = {r.doc_id: re.findall(r"[A-Z]\w\w+", r.text) for r in su.replace_personal_data(docs, KEY).collect()}
    pairs = {pair for i, text in enumerate(texts)
             for pair in zip(re.findall(r"[A-Z]\w\w+", text), made[i], strict=True)}
    named = {name for name, _ in pairs}
    assert len(pairs) == len(named) == len({new for _, new in pairs})
    assert not named & {new for _, new in pairs}
