"""Candidates for names, street addresses and national phone numbers, and what labelers say of them.

Each kind has a function that yields ``start, end, votes, shape``.  ``votes`` has
one character per labeler (yes, no or nothing); ``shape`` holds the features of
the span and its surroundings that the classifier sees.  Strings that no labeler
vouches for are not candidates.  All repetitions in the patterns are bounded, so
that texts of any length take linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

YES, NO, ABSTAIN = "1", "0", "-"
Candidate = tuple[int, int, str, str]

_CAPITAL = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ'’-]{1,30}"
_CAPITALS = re.compile(rf"(?<!\w){_CAPITAL}(?: {_CAPITAL}){{1,4}}(?!\w)")
#: Common given names in English, German, Spanish and French.
_GIVEN = frozenset(
    """Adam Alice Amy Andrew Anna Anne Anthony Barbara Brian Carol Charles Daniel David Deborah Donald Dorothy Edward Elizabeth
    Emily Emma George Helen James Jane Jennifer Jessica John Joseph Karen Kevin Laura Linda Lisa Margaret Mark Mary Matthew
    Michael Nancy Patricia Paul Peter Richard Robert Ruth Sarah Steven Susan Thomas William
    Andreas Claudia Franz Hans Heike Jürgen Karl Klaus Monika Petra Sabine Stefan Ursula Wolfgang
    Alejandro Antonio Carlos Carmen Diego Francisco Isabel Javier José Juan Lucía Luis Manuel María Miguel Pedro Pilar
    Camille Catherine Chloé François Isabelle Jacques Jean Julien Louis Marie Michel Nathalie Nicolas Philippe Pierre Sophie""".split()
)
#: Words that stand in capitals before a name without being part of it.
_BEFORE_NAMES = frozenset("Dear Hello Hi Thanks Contact Call Ask Herr Frau Señor Señora Don Doña Monsieur Madame Mr Mrs Ms Dr Prof".split())
#: Words of places and bodies rather than persons.
_BODIES = re.compile(r"\b(?:University|College|School|City|County|Street|Road|River|Lake|Bank|Company|Council|Party|Union|United|North|South|East|West|New|Day|Park)\b")
_TITLE = re.compile(r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|M)\.? |\b(?:Herrn?|Frau|Señora?|Monsieur|Madame) )\Z")
_INTRODUCES = re.compile(r"(?i)(?:\bname(?: is|:)|\bnamed|\bcontact:?|\bdear|\bsigned(?: by)?|\bregards,|\bheiße|\bllamo|\bm'appelle|\bpatient:?|\bcustomer:?) \Z")
_ARTICLE = re.compile(r"(?i)\b(?:the|der|die|das|el|la|le|les|in|of) \Z")


def names(text: str) -> Iterator[Candidate]:
    """Runs of capitalised words that may be a person's full name."""
    for found in _CAPITALS.finditer(text):
        words, start = found[0].split(" "), found.start()
        first = next((i for i, w in enumerate(words) if w in _GIVEN), next((i for i, w in enumerate(words) if w not in _BEFORE_NAMES), 0))
        start += sum(len(w) + 1 for w in words[:first])
        words = words[first:]
        if len(words) < 2:
            continue
        before = text[max(0, start - 24) : start]
        given = YES if words[0] in _GIVEN else ABSTAIN
        titled = YES if _TITLE.search(before) else ABSTAIN
        introduced = YES if _INTRODUCES.search(before) else NO if _ARTICLE.search(before) else ABSTAIN
        body = NO if _BODIES.search(" ".join(words)) else ABSTAIN
        votes = given + titled + introduced + body
        if YES in votes:
            yield start, found.end(), votes, votes + str(len(words))


_ADDRESS = re.compile(
    rf"(?<![\w.,])(?:[0-9]{{1,5}}[A-Za-z]?,? (?:{_CAPITAL} ){{1,3}}(?P<en>Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way|Place)"
    rf"|[A-ZÄÖÜ][\wäöüß-]{{1,30}}(?P<de>straße|strasse|str\.|weg|platz|gasse|allee) [0-9]{{1,4}}[a-z]?"
    rf"|[0-9]{{1,4}}(?: bis)?,? (?P<fr>rue|avenue|boulevard|place|chemin|impasse) (?:(?:de|du|des|la|le) |(?:de )?l['’]){{0,2}}{_CAPITAL}(?: {_CAPITAL}){{0,2}}"
    rf"|(?P<es>Calle|Avenida|Plaza|Paseo|Camino) (?:(?:de|del|la|los|las) ){{0,2}}{_CAPITAL}(?: {_CAPITAL}){{0,2}},? [0-9]{{1,4}})(?!\w)"
)
_LIVES = re.compile(r"(?i)\b(?:address|lives?|living|resid\w{1,6}|ship to|deliver\w{0,3}|visit|home|adresse|wohn\w{0,4}|domicile|habite|dirección|vive|domicilio)\b")
_COUNTS = re.compile(r"(?i)\b(?:page|chapter|since|version|top|figure|in) \Z")
_POSTCODE = re.compile(r",? (?:[0-9]{4,5}\b|[\w' -]{2,30}, [A-Z]{2} [0-9]{5}\b)")
#: Street words that also mean other things.
_VAGUE = frozenset("Way Place Court Square Drive weg platz place".split())


def addresses(text: str) -> Iterator[Candidate]:
    """House numbers with a street, as written in four languages."""
    for found in _ADDRESS.finditer(text):
        before = text[max(0, found.start() - 32) : found.start()]
        street = ABSTAIN if found[found.lastgroup] in _VAGUE else YES
        lives = YES if _LIVES.search(before) else ABSTAIN
        counted = NO if _COUNTS.search(before) else ABSTAIN
        postcode = YES if _POSTCODE.match(text, found.end()) else ABSTAIN
        votes = street + lives + counted + postcode
        if YES in votes:
            yield *found.span(), votes, votes


_NATIONAL = re.compile(r"(?<![\w+.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,4}(?![\w/-]|[.,][0-9])")
_RINGS = re.compile(r"(?i)\b(?:tel|phone|telephone|call|fax|mobile|cell|telefon|handy|téléphone|portable|teléfono|móvil)\b")
_NUMBERS = re.compile(r"(?i)\b(?:isbn|issn|order|invoice|version|page|no|nr|id|doi|total|serial|part)\b[^\w]*\Z")
_GROUPS = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|([0-9]{3})([ .-])[0-9]{3}\2[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}|\(?0[0-9]{2,4}\)?[ /-][0-9 ]{5,9}")


def national_phones(text: str) -> Iterator[Candidate]:
    """Phone numbers without a country code, of 9 to 12 digits."""
    for found in _NATIONAL.finditer(text):
        digits = sum(c.isdigit() for c in found[0])
        if not 9 <= digits <= 12:
            continue
        before = text[max(0, found.start() - 24) : found.start()]
        grouped = YES if _GROUPS.fullmatch(found[0]) else ABSTAIN
        rings = YES if _RINGS.search(before) else ABSTAIN
        numbered = NO if _NUMBERS.search(before) else ABSTAIN
        area = YES if found[0][0] in "(0" else ABSTAIN
        votes = grouped + rings + numbered + area
        if YES in votes:
            yield *found.span(), votes, votes
