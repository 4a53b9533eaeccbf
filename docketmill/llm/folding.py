"""Normalise obfuscated spellings, such as accents, homoglyphs and leetspeak, to a canonical form."""

from __future__ import annotations

import re
import unicodedata

# Substitutes for each Latin letter: Cyrillic and Greek homoglyphs, small capitals, digits and symbols.
# "1" can represent either "i" or "l", so both letters normalise to "i".
_HOMOGLYPHS = {
    "a": "аАαΑɑᴀ4@",
    "b": "вВьβΒʙ8",
    "c": "сСϲϹᴄ",
    "d": "ԁđᴅ",
    "e": "еЕεΕᴇ3",
    "g": "ɡɢ69",
    "h": "һнНΗʜ",
    "i": "іІӏιΙıɪ1!lłʟ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟσøᴏ0",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕЅꜱ5$",
    "t": "тТτΤᴛ7",
    "u": "υμᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ2",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Plain numbers, symbols at the end of a word and a leading "!" are literal, not leetspeak. Each pattern starts with a
# required character, which lets the regex engine skip over ordinary text.
_LITERAL_SYMBOLS = re.compile(r"[@$!](?:(?<![@$!].)[@$!]*+(?!\w)|(?<=!)(?<!\w.)!*+)")
_PLAIN_NUMBER = re.compile(r"[0-9](?<![\w@$!].)[0-9]*+(?![\w@$!])")


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if character in _HOMOGLYPH_TO_LATIN:
        return _HOMOGLYPH_TO_LATIN[character]
    for normalised in (unicodedata.normalize("NFKD", character), character.casefold()):
        if normalised != character:
            return (
                "".join(map(_fold_character, normalised))
                if any(map(str.isalnum, normalised))
                else " "
            )
    return character if unicodedata.category(character)[0] in "LNM" else " "


class TextNormaliser(dict):
    """Normalises text and splits it into lower-case words, caching the translation of each character."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = _fold_character(chr(code_point))
        return self[code_point]

    def words(self, text: str) -> list[str]:
        return (
            _PLAIN_NUMBER.sub(" ", _LITERAL_SYMBOLS.sub(" ", text))
            .translate(self)
            .split()
        )
