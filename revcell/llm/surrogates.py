"""Replace personal data by surrogates that read alike.

Every detected entity gets a surrogate that depends on a secret key and the
entity alone, so all mentions in all documents stay the same one.  Numbers and
addresses pass through a keyed permutation of all strings of their form:
different ones stay different.  Names are learned where they follow a title, and
replaced in all documents by invented ones of the same gender and script.  A check over the whole corpus finds surrogates that two entities share
or that are somebody's real data, and draws those again.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.near_copies import row_key
from revcell.llm.rows import whole_rows, with_columns
from revcell.llm.words import small_batches
from revcell.sources.storage import Workspace

_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "г-жа")
_MALE = ("Mr", "Herr", "Monsieur", "Sr", "Señor", "г-н")
_NEUTRAL = ("Dr", "Prof")
_KINDS = ("family", "given-any", "given-male", "given-female")
_TITLES = {t: g for g, titles in (("female", _FEMALE), ("male", _MALE), ("any", _NEUTRAL)) for t in titles}

#: By first match at a place: four numbers of an address, eight of a longer one, a bank account, a social security
#: number, a telephone number with a plus sign or an area code, a card number.
_NUMBERS = re.compile(r"""(?<![\w.+])(?:
    (?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
  | (?P<ipv6>(?=[\da-fA-F:]*:[\da-fA-F]*:)[\da-fA-F]{1,4}(?::{1,2}[\da-fA-F]{1,4}){2,7})(?![\w:])
  | (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?)(?!\w)
  | (?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}
      | (?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)
  | (?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-]))""", re.X | re.A)
_LOCAL, _DOMAIN = re.compile(r"[\w.%+-]{1,64}$"), re.compile(r"(?:[\w-]{1,63}\.)+[^\W\d_]{2,24}")
#: A word without the s of a possessive.
_WORD = re.compile(r"[^\W\d_]\w*(?:['’-](?!s\b)\w+)*")
_NAMES = re.compile(rf"\b({'|'.join(_TITLES)})\b\.?(?=((?: [^\W\d_][\w'’-]*){{1,3}}))")


def _check_sum(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _is_card(text: str) -> bool:
    """Cards start with 2 to 6 and have a check digit; other numbers stay."""
    return text[0] in "23456" and _check_sum(re.sub(r"\D", "", text)) == 0


def _account_check(account: str) -> int:
    """What the check digits of an international bank account number should add
    up to: 1 if they are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _is_address(text: str) -> bool:
    """Eight groups, or fewer around one gap; short ones name no host."""
    groups, gaps = len(re.findall(r"\w+", text)), text.count("::")
    return len(re.sub(":", "", text)) >= 8 and (groups == 8 and not gaps or groups < 8 and gaps == 1)


_REAL = {
    "ip": lambda text: max(map(int, text.split("."))) < 256,
    "ipv6": _is_address,
    "iban": lambda text: _account_check(text) == 1,
    "card": _is_card,
    "phone": lambda text: sum(map(str.isdigit, text)) >= 7,
}


def entities(text: str | None) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text other than names, in no
    order."""
    text = text or ""
    at = text.find("@")
    while at >= 0:
        local, domain = _LOCAL.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if local and domain:
            yield local.start(), domain.end(), "email"
        at = text.find("@", domain.end() if domain else at + 1)
    for match in _NUMBERS.finditer(text):
        kind = match.lastgroup
        if kind not in _REAL or _REAL[kind](match[0]):
            yield *match.span(), kind


def titled_names(text: str | None) -> Iterator[tuple[str, str]]:
    """(kind, word) of the names that follow a title: the last is a family name."""
    if text and any(title in text for title in _TITLES):
        for match in _NAMES.finditer(text):
            words = _WORD.findall(match[2])
            upper = next((i for i, w in enumerate(words) if not w[0].isupper()), len(words))
            for i, word in enumerate(words[:upper]):
                yield "family" if i == upper - 1 else f"given-{_TITLES[match[1]]}", word


def _number(key: bytes, *parts) -> int:
    text = "\x1f".join(map(str, parts)).encode()
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16).digest())


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``: eight Feistel rounds
    over the next even number of bits, again while the result is too large."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            left, right = right, left ^ _number(key, tweak, size, turn, right) & mask
        value = left << half | right
        if value < size:
            return value


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _block(c: str) -> str:
    """The characters around one, as Unicode lays out a script."""
    return "".join(map(chr, range(ord(c) & ~127, (ord(c) | 127) + 1)))


def _alphabet(c: str) -> str:
    """What may stand for a character: letters of its script and case, or
    digits; others stand for themselves."""
    if c.isascii() or not c.isalnum():
        return next((a for a in _ALPHABETS if c in a), c)
    return "".join(other for other in _block(c) if unicodedata.category(other) == unicodedata.category(c))


def same_form(text: str, key: bytes, tweak: str) -> str:
    """Another string with digits for digits and letters for letters."""
    alphabets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, tweak), []
    for alphabet in reversed(alphabets):
        value, digit = divmod(value, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _refill(form: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isalnum() else c for c in form)


_SYLLABLES = {
    "LATIN": "ba be di do fa fi ga go ha jo ka ke la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te ti va".split(),
    "CYRILLIC": "ба ве да де га ка ла ле ли ма ми на не ни ра ре ри ро са се та те ти ва ви".split(),
    "GREEK": "βα γα δα δε κα λα λε λι μα με μι να νε νι ρα ρε ρι σα τα τε τι".split(),
}
_ENDS = {"LATIN": ("na", "n"), "CYRILLIC": ("на", "н"), "GREEK": ("να", "ς")}


def _name(value: str, kind: str, key: bytes, again: int) -> str:
    script = unicodedata.name(value[0], "LATIN").split()[0]
    draw = _number(key, "name", kind, value, again)
    if script not in _SYLLABLES:
        # Letters of the same block, as many as before.
        block = [c for c in _block(value[0]) if c.isalpha()]
        return "".join(block[_number(key, draw, i) % len(block)] for i in range(len(value) + again // 4))
    own, syllables = _SYLLABLES[script], []
    for _ in range(max(2, min(5, len(value) // 2)) + again):
        draw, at = divmod(draw, len(own))
        syllables.append(own[at])
    female, male = _ENDS[script]
    end = {"given-female": female, "given-male": male}.get(kind, "")
    name = "".join(syllables) + end
    return name.upper() if value.isupper() and len(value) > 1 else name.capitalize()


def surrogate(value: str, kind: str, key: bytes, again: int = 0) -> str:
    """The surrogate of an entity; ``again`` counts draws that were refused."""
    tweak = f"{kind}/{again}"
    if kind == "email":
        local, _, domain = value.rpartition("@")
        # A reserved top-level domain: never anybody's mailbox.
        return same_form(f"{local}@{domain}", key, tweak) + ".example"
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))))
        return ".".join(map(str, permute(number, 1 << 32, key, tweak).to_bytes(4)))
    if kind == "ipv6":
        digits = value.replace(":", "")
        drawn = permute(int(digits, 16), 16 ** len(digits), key, tweak)
        return _refill(value, f"{drawn:0{len(digits)}x}")
    if kind == "iban":
        plain = value.replace(" ", "")
        account = same_form(plain[4:], key, tweak)
        return _refill(value, f"{plain[:2]}{98 - _account_check(plain[:2] + '00' + account):02}{account}")
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        start = digits[0] + same_form(digits[1:-1], key, tweak)
        last = next(d for d in "0123456789" if _check_sum(start + d) == _check_sum(digits))
        return _refill(value, start + last)
    if kind in ("phone", "ssn"):
        # Where all numbers of a form are taken, longer ones are free.
        value += "0" * (again // 4)
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + same_form(value[len(country):], key, tweak)
    if kind in ("phone", "ssn"):
        return same_form(value, key, tweak)
    return _name(value, kind, key, again)


def rewrite(text: str | None, key: bytes, known: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with surrogates, and how many there are.  ``known`` has the names
    to replace, as (kind, word), and how many draws of an entity were refused."""
    out, done, count = [], 0, 0
    names = {word: kind for kind, word in known if kind in _KINDS}
    found = [*entities(text)]
    if names:
        found += [(*word.span(), names[word[0]]) for word in _WORD.finditer(text or "") if word[0] in names]
    for start, end, kind in sorted(found, key=lambda e: (e[0], -e[1])):
        if start >= done:
            value = text[start:end]
            out += text[done:start], surrogate(value, kind, key, known.get((kind, value), 0))
            done, count = end, count + 1
    return (text if not count else "".join([*out, text[done:]])), count


def _each_text(find):
    """Rows (id, kind, value) for what ``find`` gives for each text, each once."""
    def rows(batches):
        for batch in batches:
            ids, kinds, values = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                for kind, value in {*find(text)}:
                    ids.append(i), kinds.append(kind), values.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int32())), pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                ["id", "kind", "value"])
    return rows


def _personal(text: str | None) -> Iterator[tuple[str, str]]:
    yield from ((kind, text[start:end]) for start, end, kind in entities(text))
    yield from titled_names(text)


def _capitalised(text: str | None) -> Iterator[tuple[str, str]]:
    return (("word", word) for word in _WORD.findall(text or "") if word[0].isupper())


def _one_kind(names: DataFrame) -> DataFrame:
    """(value, kind): each name with one kind for the whole corpus.  A given name
    with a gender comes before one without, and that before a family name; then the
    more frequent kind counts."""
    counts = names.groupBy("value", "kind").agg(F.count(F.lit(1)).alias("n"))
    rank = F.array_position(F.array(*map(F.lit, ("family", "given-any"))), F.col("kind"))
    gendered = F.when(rank == 0, 3).otherwise(rank)
    return counts.groupBy("value").agg(F.max_by("kind", F.struct(gendered, "n", "kind")).alias("kind"))


def _draw(key: bytes):
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array, again: pa.Array) -> pa.Array:
        columns = (kinds.to_pylist(), values.to_pylist(), again.to_pylist())
        return pa.array([surrogate(v, k, key, n) for k, v, n in zip(*columns)], pa.string())
    return draw("kind", "value", "again")


def checked(found: DataFrame, key: bytes, work: Workspace) -> DataFrame:
    """(kind, value, again, surrogate) for the distinct entities (kind, value):
    all surrogates differ, and none is an entity itself."""
    drawn = work.save(found.select("kind", "value").distinct().withColumn("again", F.lit(0)).withColumn("surrogate", _draw(key)))
    real = drawn.select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    while True:
        order = Window.partitionBy("surrogate").orderBy("again", "kind", "value")
        refused = drawn.withColumn("nth", F.row_number().over(order)).join(real, "surrogate", "left").withColumn(
            "refused", (F.col("nth") > 1) | F.col("real").isNotNull())
        if refused.where("refused").isEmpty():
            return drawn
        next_ = refused.select("kind", "value", (F.col("again") + F.col("refused").cast("int")).alias("again"))
        drawn = work.save(next_.withColumn("surrogate", _draw(key)))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and the column replaced: how many
    there are; it takes the place of a column of that name.

    E-mail addresses, IP addresses, bank account, card, telephone and social
    security numbers are replaced, and names: every capitalised word that follows
    a title in any document is one in all documents.  Rows without id or with the
    same one are told apart by their text; texts that are null, empty or without
    such data stay as they are."""
    secret = hashlib.blake2b(key.encode()).digest()
    small_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "surrogates")
    texts = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("id"), text_col)
    schema = f"id {dict(texts.dtypes)['id']}, kind string, value string"
    found = work.save(texts.mapInArrow(_each_text(_personal), schema))
    is_name = F.col("kind").isin(*_KINDS)
    names = work.save(_one_kind(found.where(is_name)))
    if not names.isEmpty():
        words = texts.mapInArrow(_each_text(_capitalised), schema).drop("kind")
        found = work.save(found.where(~is_name).unionByName(words.join(names, "value")))
    known = checked(found, secret, work).where(is_name | (F.col("again") > 0)).drop("surrogate")
    known = work.save(found.join(known, ["kind", "value"]).distinct().groupBy("id").agg(
        F.collect_list(F.struct("kind", "value", "again")).alias("known")))

    @F.arrow_udf("struct<text string, replaced int>")
    def rewritten(texts: pa.Array, refused: pa.Array) -> pa.Array:
        rows = [rewrite(t, secret, {(r["kind"], r["value"]): r["again"] for r in more or ()})
                for t, more in zip(texts.to_pylist(), refused.to_pylist())]
        out, counts = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int32())], ["text", "replaced"])

    same = row_key(F.col("row")[id_col], F.col("row")[text_col]).eqNullSafe(F.col("id"))
    new = whole_rows(docs).join(known, same, "left").withColumn(
        "new", rewritten(F.col("row")[text_col], F.col("known")))
    return with_columns(new, docs.columns, {text_col: F.col("new.text"), "replaced": F.col("new.replaced")})
