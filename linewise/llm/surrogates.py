"""Replacing personal data with keyed surrogates of the same kind and form.

Found are e-mail addresses, telephone numbers, IP addresses, bank accounts (IBAN),
payment-card numbers, social-security numbers, long secrets and names with a title.
Once a title has shown a name, its parts are found in the whole text, with or without
a title. Each part is an entity of its own, so that after ``Mr John Smith`` both
``Smith`` and ``Mr Smith`` get the matching part of the surrogate. Chinese names are
entities as a whole. Names keep their script: Latin, Cyrillic, Greek or Chinese; those
of other scripts get Latin letters. Names that no title introduces are not found.

A surrogate is drawn from a keyed hash of the entity's canonical value, so one person,
number or address gets the same surrogate wherever it occurs, however it is
written there. It keeps the form of the mention: digits for digits, letters of
the same script and case, the same punctuation. Addresses stay valid, card numbers
keep a right check digit, and names keep the gender that the title shows.

Two entities must not share a surrogate, and no surrogate may be a real entity of
the corpus. All distinct entities are checked for this, and those that fail draw
again until none does. The few that drew more than once are all that has to be
looked up when texts are rewritten; others follow from the key alone.

A NULL text stays NULL, one without entities is returned unchanged.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect_right
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint

BROADCAST_BYTES = 32 << 20

# Titles before a name, by the gender that they show (n: none).
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин", "κύριος", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа",
          "κυρία", "Κυρία"],
    "n": ["Dr", "Prof"],
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
# Titles after a Chinese name, frequent family names, and characters of given names.
CHINESE_TITLES = {"先生": "m", "女士": "f", "小姐": "f", "太太": "f"}
FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许邓韩冯曹彭曾肖田董潘袁蔡蒋余于杜叶程魏苏吕丁任卢姚沈钟姜崔谭陆范汪廖石金贾韦夏付方邹熊白孟秦邱侯江尹薛闫段雷龙黎史陶贺毛郝顾龚邵万覃武钱戴严莫孔向常"
GIVEN_NAMES = "伟芳娜敏静丽强磊军洋勇艳杰娟涛明超霞平刚华文辉玲玉红春燕建国志海云峰宇晨浩欣怡佳琪雪梅兰凤英"
# A capital letter, or one of a script without capitals.
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яёά-ώ]"
_PART = rf"{_CAPITAL}(?:['’]{_CAPITAL})?\w+"
PATTERNS = {
    "email": r"(?<!\w)(?<!\w[.+-])\w[\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": (r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}"
           r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\w|\.[0-9])"),
    "ipv6": (r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:[0-9A-Fa-f]{1,4}:){2,6}"
             r"(?::[0-9A-Fa-f]{1,4}){0,4}:)[0-9A-Fa-f]{1,4}(?![\w:])"),
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "phone": (r"(?<!\w)\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)"
              r"|(?<!\w)(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?!\w)"),
    "ssn": r"(?<!\w)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w)",
    "card": r"(?<!\w)[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?!\w)",
    "secret": r"(?<!\w)(?<!\w-)(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[\w-]{32,}(?!\w)",
    "name": (r"\b(?:" + "|".join(map(re.escape, _GENDER)) + r")\b\.? "
             rf"(?P<who>{_PART}(?:[ -]{_PART})?)"),
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Every entity has one of these characters in its first word, and begins at a START.
TRIGGER = re.compile("[0-9@" + "".join({title[0] for title in _GENDER}) + "]")
START = re.compile(r"(?<!\w)[\w+(]")
_TITLES = tuple(_GENDER)
NAME_PART = re.compile(rf"(?<!\w){_PART}")
CHINESE_NAME = re.compile(f"[{FAMILY_NAMES}][\u4e00-\u9fff]{{0,2}}?(?={'|'.join(CHINESE_TITLES)})")
_CHINESE_START = re.compile(f"[{FAMILY_NAMES}]")
_VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу", "greek": "αειου"}
_CONSONANTS = {"latin": "bdfgklmnprstv", "cyrillic": "бвгдзклмнпрст", "greek": "βγδκλμνπρτφ"}


def _matches(text: str):
    """Matches of ``ENTITY``, tried only at the words that hold a trigger."""
    done = 0
    for trigger in TRIGGER.finditer(text):
        at = trigger.start()
        if at < done or text[at].isalpha() and not text.startswith(_TITLES, at):
            continue
        before = text[done:at]
        word = before.rsplit(None, 1)[-1] if before and not before[-1].isspace() else ""
        for start in START.finditer(text, at - len(word), at + 1):
            if match := ENTITY.match(text, start.start()):
                yield match
                done = match.end()
                break
        else:
            done = at + 1


def _further_mentions(text: str, names: dict[str, str], found: list[tuple]):
    """Mentions of known ``names`` (kind by canonical value) outside of those ``found``."""
    begins = [begin for begin, *_ in found]

    def free(begin: int) -> bool:
        i = bisect_right(begins, begin)
        return i == 0 or found[i - 1][1] <= begin

    for part in NAME_PART.finditer(text):
        value = part[0].title()
        if value in names and free(part.start()):
            yield *part.span(), names[value], value
    done = 0
    for start in _CHINESE_START.finditer(text) if any(n[0] in FAMILY_NAMES for n in names) else ():
        at = start.start()
        for size in (3, 2):
            value = text[at:at + size]
            if at >= done and len(value) == size and value in names and free(at):
                yield at, at + size, names[value], value
                done = at + size


def find_entities(text: str | None) -> list[tuple]:
    """(begin, end, kind, canonical value) of every mention in ``text``, in order."""
    found, names = [], {}
    text = text or ""
    for match in _matches(text):
        kind = match.lastgroup if match.lastgroup != "who" else "name"
        if kind == "name":
            gender = _GENDER[re.match(r"[\w-]+", match[0])[0]]
            for part in NAME_PART.finditer(text, *match.span("who")):
                found.append((*part.span(), f"name-{gender}", part[0].title()))
            continue
        value = match[0]
        if kind in ("phone", "card", "ssn"):
            value = re.sub(r"\D", "", value)
        elif kind in ("email", "ipv6"):
            value = value.lower()
        elif kind == "iban":
            value = value.replace(" ", "")
        found.append((*match.span(), kind, value))
    if any(title in text for title in CHINESE_TITLES):
        for match in CHINESE_NAME.finditer(text):
            found.append((*match.span(), f"name-{CHINESE_TITLES[text[match.end():match.end() + 2]]}",
                          match[0]))
        found.sort()
    for *_, kind, value in found:
        if kind.startswith("name") and names.get(value, "name-n") == "name-n":
            names[value] = kind
    if names:
        # A title without gender leaves it to other mentions of the name.
        found = [(b, e, names[v] if k == "name-n" else k, v) for b, e, k, v in found]
        found = sorted(found + list(_further_mentions(text, names, found)))
    return found


def _numbers(key: bytes, kind: str, value: str, draw: int):
    """An endless keyed stream of numbers below 256 for one entity."""
    seed = hmac.new(key, f"{kind}\0{value}\0{draw}".encode("utf-8", "surrogatepass"), "sha256").digest()
    block = 0
    while True:
        yield from blake2b(block.to_bytes(8, "big"), key=seed).digest()
        block += 1


def _check_digit(digits: str) -> str:
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4)
                for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _name(word: str, numbers, gender: str) -> str:
    if word[0] in FAMILY_NAMES:
        return "".join(group[next(numbers) % len(group)]
                       for group in [FAMILY_NAMES] + [GIVEN_NAMES] * (len(word) - 1))
    script = ("cyrillic" if re.match("[А-яЁё]", word) else
              "greek" if re.match("[Ά-ώ]", word) else "latin")
    letters = [(_VOWELS if i % 2 else _CONSONANTS)[script] for i in range(len(word) | 1)]
    made = "".join(group[next(numbers) % len(group)] for group in letters)
    # Masculine forms end in a consonant, feminine ones in a.
    return (made + (_VOWELS[script][0] if gender == "f" else "")).capitalize()


# After so many attempts each, names and addresses get longer: a short form has few
# surrogates, and a table may hold more entities of that form.
DRAWS_PER_LENGTH = 4


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The canonical replacement of a canonical value; ``draw`` numbers the attempts."""
    numbers = _numbers(key, kind, value, draw)
    longer = "xx" * (draw // DRAWS_PER_LENGTH)
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind.startswith("name"):
        *before, last = re.split("(['’])", value)
        return "".join(part if part in "'’" else _name(part, numbers, "") for part in before) \
            + _name(last + longer, numbers, kind[-1])
    if kind == "email":
        local, _, domain = value.partition("@")
        name, dot, ending = domain.rpartition(".")
        return f"{_same_form(local + longer, numbers)}@{_same_form(name, numbers)}{dot}{ending}"
    made = _same_form(value, numbers)
    if kind == "iban":
        # The country stays; the check digits make the number 1 modulo 97.
        rest = "".join(str(int(c, 36)) for c in made[4:] + value[:2] + "00")
        return f"{value[:2]}{98 - int(rest) % 97:02d}{made[4:]}"
    if kind == "card" and _check_digit(value[:-1]) == value[-1]:
        made = made[:-1] + _check_digit(made[:-1])
    return made


def _same_form(value: str, numbers) -> str:
    out = []
    for char in value:
        if char.isdigit():
            out.append(str(next(numbers) % 10))
        elif char.isalpha():
            group = "abcdef" if char in "abcdef" else "abcdefghijklmnopqrstuvwxyz"
            letter = group[next(numbers) % len(group)]
            out.append(letter.upper() if char.isupper() else letter)
        else:
            out.append(char)
    return "".join(out)


def _written_like(made: str, mention: str, kind: str) -> str:
    """The canonical surrogate in the form of one mention."""
    if kind in ("phone", "card", "ssn", "iban"):
        signs = iter(made)
        return "".join(next(signs) if c.isalnum() else c for c in mention)
    return made.upper() if mention.isupper() else made


def replace_entities(text: str | None, key: bytes, draws: dict | None = None):
    """(``text`` with surrogates, number of mentions). ``draws`` has the attempt
    of entities that drew more than once, by (kind, value)."""
    if text is None:
        return None, 0
    parts, at, found = [], 0, 0
    for begin, end, kind, value in find_entities(text):
        made = surrogate(key, kind, value, (draws or {}).get((kind, value), 0))
        parts += [text[at:begin], _written_like(made, text[begin:end], kind)]
        at, found = end, found + 1
    return "".join(parts) + text[at:], found


def redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``draw`` of the entities whose first surrogate was taken.

    ``entities`` has distinct (``kind``, ``value``). Of those that draw the same
    surrogate the smallest value keeps it.
    """
    @F.pandas_udf("string")
    def drawn(kind: pd.Series, value: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, d) for k, v, d in zip(kind, value, draw, strict=True)],
                         dtype=object)

    family = F.substring_index("kind", "-", 1)
    real = entities.select(family.alias("family"), F.col("value").alias("made")).distinct()
    state = entities.withColumn("draw", F.lit(0))
    while True:
        state = reliable_checkpoint(state.select("kind", "value", "draw", family.alias("family"),
                                                 drawn("kind", "value", "draw").alias("made")))
        owners = (state.groupBy("family", "made")
                  .agg(F.min(F.struct("draw", "kind", "value")).alias("owner"),
                       F.count(F.lit(1)).alias("n")).where("n > 1"))
        clashes = (state.join(owners, ["family", "made"])
                   .where(F.struct("draw", "kind", "value") != F.col("owner"))
                   .select("kind", "value")
                   .unionByName(state.join(real, ["family", "made"], "left_semi")
                                .select("kind", "value")).distinct().withColumn("again", F.lit(1)))
        clashes = reliable_checkpoint(clashes)
        if clashes.isEmpty():
            return state.where("draw > 0").select("kind", "value", "draw")
        state = (state.join(clashes, ["kind", "value"], "left")
                 .select("kind", "value", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")))


def replace_personal_data(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text`` and the number of ``entities`` replaced."""
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def entities_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in
                           sorted({(k, v) for _, _, k, v in find_entities(t)})] for t in texts])

    # Texts are told apart by hash: ids may be missing or repeated.
    mentions = reliable_checkpoint(
        documents.select(F.xxhash64(text).alias("_text"), F.explode(entities_of(text)).alias("e"))
        .select("_text", "e.kind", "e.value"))
    again = redrawn(mentions.select("kind", "value").distinct(), key)
    by_text = reliable_checkpoint(
        mentions.join(again, ["kind", "value"]).distinct()
        .groupBy("_text").agg(F.collect_list(F.struct("kind", "value", "draw")).alias("_draws")))

    @F.pandas_udf("text string, entities int")
    def replaced(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = [replace_entities(t, key, None if d is None else
                                 {(x["kind"], x["value"]): x["draw"] for x in d})
                for t, d in zip(texts, draws, strict=True)]
        return pd.DataFrame(rows, columns=["text", "entities"])

    found = lookup_join(documents.withColumn("_text", F.xxhash64(text)), by_text, "_text",
                        max_broadcast_bytes=BROADCAST_BYTES)
    return (found.withColumn("_new", replaced(text, "_draws"))
            .withColumns({text: F.col("_new.text"), "entities": F.col("_new.entities")})
            .select(*[c for c in documents.columns if c != "entities"], "entities"))
