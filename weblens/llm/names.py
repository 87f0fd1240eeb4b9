"""Made-up names for real ones, one for each.

A common given name becomes another one of the same gender and script.  Any
other name is read as a number: its place among all strings of letters, short
ones first.  A keyed permutation moves it among the names of as many syllables,
and the result is spelled with syllables and an ending that is usual in surnames.
Numbers and spellings belong to each other one to one, so two names never
get the same replacement, whatever their number.
"""

from __future__ import annotations

from dataclasses import dataclass

from weblens.llm.permutation import permute

# Common given names that are no ordinary words, by gender and script.
WOMEN = """
    Alice Andrea Anna Anne Barbara Brigitte Camille Carmen Catherine Charlotte Christine Claudia Elena Elizabeth Emily Emma
    Hannah Helen Isabel Jennifer Jessica Joan Julia Katharina Laura Linda Lisa Lucía Maria María Marie Mary Monika Natalia
    Olga Patricia Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula Victoria
""".split()
MEN = """
    Adam Alexander Alejandro Andreas Andrew Antonio Benjamin Carlos Charles Christian Daniel David Diego Dmitri Eduardo
    Fernando Francisco Gabriel Georg George Hans Heinrich Henri Ivan Jacques James Javier Jean Johann John Jorge José Joseph
    Juan Karl Kevin Klaus Laurent Louis Lucas Luis Manuel Martin Matthew Michael Miguel Nicolas Oliver Pablo Paul Pedro Peter
    Philippe Pierre Richard Robert Samuel Sebastian Sergei Stefan Stephen Thomas Vladimir William Wolfgang
""".split()
RUSSIAN_WOMEN = "Анна Елена Мария Наталья Ольга".split()
RUSSIAN_MEN = "Владимир Дмитрий Иван Сергей".split()
GIVEN_NAMES = frozenset(WOMEN + MEN + RUSSIAN_WOMEN + RUSSIAN_MEN)
_GIVEN = {name.lower(): (names, i) for names in (WOMEN, MEN, RUSSIAN_WOMEN, RUSSIAN_MEN) for i, name in enumerate(names)}


@dataclass(frozen=True)
class Spelling:
    """Names made of syllables: a start, a vowel and a close each, and an ending after the last.

    No start is a close with another start after it, and no ending ends in another one,
    so a name can be read in one way only.
    """

    letters: str  # of the names that are replaced
    starts: tuple[str, ...]
    vowels: str
    closes: tuple[str, ...]
    endings: tuple[str, ...]
    first_vowels: str = ""  # of the first syllable, if others than the rest

    def spell(self, name: str, key: bytes) -> str:
        """The replacement of a name in small letters."""
        number = 0
        for letter in name:
            number = number * len(self.letters) + self.letters.index(letter) + 1
        first = self.first_vowels or self.vowels
        marks = len(self.starts) * len(self.closes)
        syllables, size = 1, marks * len(first) * len(self.endings)
        while number >= size:
            number -= size
            syllables, size = syllables + 1, size * marks * len(self.vowels)
        number, at = divmod(permute(number, size, key), len(self.endings))
        parts = [self.endings[at]]
        for i in range(syllables):
            for choices in (self.closes, first if i == syllables - 1 else self.vowels, self.starts):
                number, at = divmod(number, len(choices))
                parts.append(choices[at])
        return "".join(reversed(parts))


_STARTS = tuple("b br d dr f fr g gr h j k kr l m n p pr r s st t tr v w".split())
_ENDINGS = tuple("""
    bach beck berg brook burg by dahl dorf feld field ford gard ham haus hoff holm hurst ley lund mann mont more quist
    sen sky son stad stein ston strom thal vale vik wald well wick wood worth
""".split())
_PLAIN = "abcdefghijklmnopqrstuvwxyz"
LATIN = Spelling(_PLAIN, _STARTS, "aeiou", ("", "l", "n", "r"), _ENDINGS)
ACCENTED = Spelling(_PLAIN + "àâäáãåæçèéêëìíîïñòóôöõøœßùúûüýÿ", _STARTS, "aeiou", ("", "l", "n", "r"), _ENDINGS, "äöüéèáíó")
_RUSSIAN = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_RUSSIAN_STARTS = tuple("б в г д ж з к л м н п р с ст т ф х ч ш".split())
RUSSIAN_MAN = Spelling(_RUSSIAN, _RUSSIAN_STARTS, "аеиоу", ("", "л", "н", "р"), ("ков", "нов", "лев", "хин", "шин", "вский"))
RUSSIAN_WOMAN = Spelling(_RUSSIAN, _RUSSIAN_STARTS, "аеиоу", ("", "л", "н", "р"),
                         ("кова", "нова", "лева", "хина", "шина", "вская"))


def another_name(name: str, key: bytes) -> str | None:
    """The replacement of one word of a name, in the same case; None if it has letters of other scripts."""
    small = name.lower()
    if small in _GIVEN:
        names, i = _GIVEN[small]
        new = names[permute(i, len(names), key)]
    else:
        woman = small[-1:] in ("а", "я")
        kinds = (LATIN, ACCENTED, RUSSIAN_WOMAN if woman else RUSSIAN_MAN)
        kind = next((k for k in kinds if set(small) <= set(k.letters)), None)
        if kind is None:
            return None
        new = kind.spell(small, key).capitalize()
    if name == small:
        return new.lower()
    return new.upper() if len(name) > 1 and name.isupper() else new
