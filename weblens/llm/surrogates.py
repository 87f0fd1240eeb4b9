"""Replace personal data by made-up data of the same form.

Each entity is read as a number in the set of all strings of its shape: digits
stay digits, vowels vowels and consonants consonants of the same script, with
their case.  A keyed permutation of that set gives the replacement.  So the
same entity has the same replacement in every document, two entities never share
one, and no table of entities has to be gathered.  Names become other names of
the same script and gender in the same way, see :mod:`weblens.llm.names`.

Names are found after a title or where a common given name comes before another
capitalized word, and then wherever their parts stand in the same document.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weblens.llm.batches import limit_batches, text_slices
from weblens.llm.names import GIVEN_NAMES, another_name
from weblens.llm.permutation import permute

# Letters that may stand for each other, by script.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáéèêëíìîïóòôöúùûü", "аеиоуыэюя",
             "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_CLASS = {c: a for a in ALPHABETS for c in a}

EMAIL = re.compile(r"(?<![\w.+-])([\w+-][\w.+-]{0,63})@((?:[\w-]{1,63}\.)+[A-Za-z]{2,})")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)")
# The first group has three digits or more and not only letters, unlike names in program code.
ADDRESS_6 = re.compile(r"(?<![\w:.])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{3,4}:[0-9A-Fa-f:]{1,34}(?![\w:]|\.\d)")
CARD = re.compile(r"(?<![\w.])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})(?!\w|\.\d)")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_MARKS = r"[ \u00a0\u202f.()/-]{0,3}"
PHONE = re.compile(
    r"(?<![\w.])(?:"
    # With a country code; first the usual length, so that a number after it is no part of it.
    rf"(?:\+|00)(?:(?:[17]|44)(?:{_MARKS}\d){{10}}|3[34](?:{_MARKS}\d){{9}})(?!\w|\.\d)"
    rf"|\+(?:\d{{8,15}}|{_CODE}[ -]?(?:\(0\) ?)?\(?\d{{2,5}}\)?[ /-]\d{{5,8}}(?:-\d{{1,4}})?)(?!\w|\.\d)"
    rf"|\+{_CODE}(?:{_MARKS}\d){{6,12}}|00{_CODE}(?:{_MARKS}\d){{9,12}}"
    r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    # With a leading zero: in pairs, after an area code, or without any space.
    r"|0[1-9](?P<gap>[ \u00a0\u202f.-]?)\d\d(?:(?P=gap)\d\d){3}"
    r"|\(?0[1-9]\d{1,4}\)?(?: ?/ ?|[ -])(?:\d{5,8}|\d{3,4}[ -]\d{3,5}(?:[ -]\d{2,4})?)|0[1-9]\d{8,10}"
    # Nine digits; millions written in groups of three are none.
    r"|1[3-9]\d(?:[ -]?\d{4}){2}"
    r"|[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]\d\d){2}|[67]\d\d[ -]\d{3}[ -](?!000)\d{3}"
    r")(?!\w|\.\d)")
PHONE_HEAD = re.compile(rf"(?:(?:\+|00){_CODE})?\D*0*")
SOCIAL = re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])")
_CAPITAL = f"[{''.join(filter(str.isupper, map(chr, range(0x530))))}]"
_NAME = rf"(?:(?:von|van|der|den|de|del|la|las|los|du|di|da|zu|zur|le) )*(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]*(?:-{_CAPITAL}[^\W\d_]*)*"
TITLED = re.compile(r"\b(?:(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora|Г-н|Г-жа)\.? )+"
                    rf"((?:{_CAPITAL}\. ?)*{_NAME}(?: {_CAPITAL}\.)*(?: {_NAME}){{0,2}}|[^\W\d_]+)")
LETTERS = re.compile(r"[^\W\d_]+")
GIVEN = re.compile(rf"([A-ZА-Я](?<![\w'’-].)[^\W\d_]+)(?=((?: {_CAPITAL}\.)* {_NAME}))")
# Names that are also ordinary words or months; standing alone, they are taken as such.
ORDINARY = frozenset("""
    April Art August Bill Black Brown Dawn Drew Faith Frank Grace Grant Green Hope Joy June Long Mark May Pat Price Rich Rose
    Stein Sue Summer White Will Young Braun Klein Lange Schwarz Weiss Blanc Petit Rey
""".split())
PRIVATE = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "127.0.0.0/8")]


def reshape(text: str, key: bytes, keep: Callable[[int], bool] = lambda i: False) -> str:
    """Another string of the same shape; ``keep`` tells positions that stay as they are."""
    slots = [(i, _CLASS[c.lower()]) for i, c in enumerate(text) if c.lower() in _CLASS and not keep(i)]
    number, size = 0, 1
    for i, alphabet in slots:
        number, size = number * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
    if size == 1:
        return text
    number, out = permute(number, size, key), list(text)
    for i, alphabet in reversed(slots):
        number, at = divmod(number, len(alphabet))
        out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
    return "".join(out)


def _check_sum(digits: str) -> int:
    """The sum that ends in 0 for a valid card number."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def new_email(match: re.Match, key: bytes) -> str:
    """Another local part at the same domain."""
    return f"{reshape(match[1], key)}@{match[2]}"


def new_address(match: re.Match, key: bytes) -> str:
    """Another network address, in the same private network if it is in one; what is no valid one stays."""
    parts = [int(p) for p in match[0].split(".")]
    if max(parts) > 255:
        return match[0]
    number = int.from_bytes(bytes(parts), "big")
    for network in PRIVATE:
        low, size = int(network[0]), network.num_addresses
        if low <= number < low + size:
            return str(ipaddress.ip_address(low + permute(number - low, size, key)))
    # Among all addresses, go on until the result is a public one again.
    while True:
        number = permute(number, 1 << 32, key)
        if not any(int(n[0]) <= number <= int(n[-1]) for n in PRIVATE):
            return str(ipaddress.ip_address(number))


def addresses_6(text: str) -> Iterator[re.Match]:
    """Network addresses of eight groups, any of which may be left out for a double colon."""
    for match in ADDRESS_6.finditer(text):
        if "::" in match[0] or match[0].count(":") == 7:
            try:
                ipaddress.IPv6Address(match[0])
            except ValueError:
                continue
            yield match


def new_address_6(match: re.Match, key: bytes) -> str:
    """Another address with the same first group."""
    high, low = divmod(int(ipaddress.IPv6Address(match[0])), 1 << 112)
    return str(ipaddress.IPv6Address((high << 112) + permute(low, 1 << 112, key)))


def _remainder(account: str) -> int:
    """What an account number leaves when divided by 97, its country and check digits last; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def accounts(text: str) -> Iterator[re.Match]:
    """Valid international account numbers."""
    return (m for m in ACCOUNT.finditer(text) if _remainder(m[0].replace(" ", "")) == 1)


def new_account(match: re.Match, key: bytes) -> str:
    """Another valid account number of the same country, with the same letters and spaces."""
    old = match[0].replace(" ", "")
    new = new_digits(old[4:], key)
    new = iter(f"{old[:2]}{98 - _remainder(old[:2] + '00' + new):02}{new}")
    return "".join(c if c == " " else next(new) for c in match[0])


def new_digits(text: str, key: bytes) -> str:
    """Other digits between the same marks, whatever the marks are."""
    digits = iter(reshape("".join(c for c in text if c.isdigit()), key))
    return "".join(next(digits) if c.isdigit() else c for c in text)


def new_card(match: re.Match, key: bytes) -> str:
    """Another card number, valid if this one is."""
    old = "".join(c for c in match[0] if c.isdigit())
    new = reshape(old[:-1], key, lambda i: len(old) == 15 and i < 2)
    new += str((_check_sum(old) - _check_sum(new + "0")) % 10)
    digits = iter(new)
    return "".join(next(digits) if c.isdigit() else c for c in match[0])


def new_phone(match: re.Match, key: bytes) -> str:
    """Another number in the same country and notation, the same for all notations of a number."""
    head = PHONE_HEAD.match(match[0]).end()
    old = "".join(c for c in match[0][head:] if c.isdigit())
    if not old or int(old[0]) == 0:
        return match[0][:head] + new_digits(match[0][head:], key)
    low = 10 ** (len(old) - 1)  # the first digit is never 0
    digits = iter(str(low + permute(int(old) - low, 9 * low, key)))
    return match[0][:head] + "".join(next(digits) if c.isdigit() else c for c in match[0][head:])


def new_part(match: re.Match, key: bytes) -> str:
    """Another part of a name."""
    return another_name(match[0], key) or reshape(match[0], key)


def new_name(match: re.Match, key: bytes) -> str:
    """The same title with another name; small words between its parts stay."""
    small = match[1] != match[1].lower()
    return match[0][:match.start(1) - match.start()] + LETTERS.sub(
        lambda m: m[0] if small and m[0][0].islower() else new_part(m, key), match[1])


def full_names(text: str) -> Iterator[re.Match]:
    """Given names that come before another capitalized word; the second group holds the rest of the name."""
    return (m for m in GIVEN.finditer(text) if m[1] in GIVEN_NAMES)


def new_full_name(match: re.Match, key: bytes) -> str:
    """Another given name and surname; small words between them stay."""
    return LETTERS.sub(lambda m: m[0] if m[0][0].islower() else new_part(m, key), match[1] + match[2])


def mentions(text: str, names: list[str]) -> Iterator[re.Match]:
    """Where parts of the names found stand in the text on their own, unless they are ordinary words."""
    parts = {p for name in names for p in LETTERS.findall(name) if len(p) > 1 and p[0].isupper()} - ORDINARY
    if not parts:
        return iter(())
    return (m for m in LETTERS.finditer(text) if m[0] in parts)


RULES = (("email", EMAIL.finditer, new_email), ("account", accounts, new_account), ("address", ADDRESS.finditer, new_address),
         ("address6", addresses_6, new_address_6), ("card", CARD.finditer, new_card), ("phone", PHONE.finditer, new_phone),
         ("social", SOCIAL.finditer, lambda m, key: new_digits(m[0], key)), ("name", TITLED.finditer, new_name))
_MAY_HOLD = re.compile(r"@|\d\d\D?\d|\d\.\d|[0-9A-Fa-f]:")


@lru_cache(maxsize=16)
def _key(secret: str, kind: str) -> bytes:
    return hashlib.blake2b(kind.encode(), key=hashlib.sha256(secret.encode()).digest()).digest()


def replace_entities(text: str, secret: str) -> tuple[str, int]:
    """The text with all entities replaced, and how many there were."""
    replaced, plain = 0, not _MAY_HOLD.search(text)
    found = []
    for kind, find, new in RULES:
        if not (plain and kind != "name"):
            found += [(m.start(), m.end(), new, m, kind) for m in find(text)]
    names = [f[3][1] for f in found if f[4] == "name"]
    for m in full_names(text):
        found.append((m.start(), m.end(2), new_full_name, m, "name"))
        names.append(m[1] + m[2])
    found += [(m.start(), m.end(), new_part, m, "name") for m in mentions(text, names)]
    parts, at = [], 0
    for start, end, new, match, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= at:
            value = new(match, _key(secret, kind))
            replaced += value != match[0]
            parts += [text[at:start], value]
            at = end
    return "".join([*parts, text[at:]]), replaced


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replacements in ``n_replaced``.

    Other columns stay, except a column ``n_replaced``, which is overwritten.
    A null text stays null; a text without personal data stays as it is.
    Repeated rows get the same replacements.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, numbers = zip(*[replace_entities(t, secret) if t else (t, 0)
                                   for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
                + [pa.array(numbers, pa.int64())], names=[*columns, "n_replaced"])

    limit_batches(docs.sparkSession)
    rest = docs.drop("n_replaced")
    return rest.mapInArrow(run, StructType([*rest.schema.fields]).add("n_replaced", "long"))
