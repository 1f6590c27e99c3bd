"""Secrets in text: known formats, plus strings that pass tests of randomness.

Three patterns find assigned values, access key ids and long hexadecimal
strings.  Beyond them, every long string with letters is tested, as a whole
and by the parts of a path: its encoding is inferred from its characters, then the evenness of its
alphabet (chi-squared), its runs above and below the middle of the alphabet and
its serial correlation are measured.  What passes for random there gets a
p-value: how much likelier the string is as an ordinary identifier than as
random characters.  The p-values of a document are accepted up to a fixed
false-discovery rate.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import read_documents

KINDS = ("assign", "access", "hex", "random")  # also the order of spans that start together
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("passw", "secret", "token", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
PATH_PART = re.compile(r"[^/]{20,}")
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the smallest alphabet up; a string has the first one that holds all its characters.
#: Strings in a single case are read in lower case.
ALPHABETS = (LOWER, DIGITS + "abcdef", DIGITS + LOWER, LOWER.upper() + LOWER, DIGITS + LOWER.upper() + LOWER,
             LOWER.upper() + LOWER + DIGITS + "+/", LOWER.upper() + LOWER + DIGITS + "-_")
ORDINARY = 5000  # ordinary identifiers per encoding that the character transitions are learned from
SMOOTHING = 5  # weight of a character's overall frequency against its count after another character
#: What identifiers are made of, for the letters that follow each other in them.
WORDS = """
    access account action active address admin after alarm album amount android apache archive article array assets async author
    backup banner base before best black block blog board body book branch browser buffer build business button cache calendar
    camera campaign category center change channel chapter check child city class client clock cloud cluster code color column
    comment common community company config connection content context control cookie copy count country course create current
    customer daily dashboard data database date debug default delete deploy design detail device dialog digital director display
    document domain download draft driver edit education email engine english entry environment error event example export
    family feature field file filter final first folder font football format forum frame free from function gallery game garden
    gateway general global google graph green group guide handler hash head health height help history home hotel house http
    image import index info input install instance interface internal international invoice issue item java journal json june
    kernel keyboard king knowledge label language large last latest layer layout length level library light linux list local
    location login machine mail main manager market master media member memory menu message method mobile model module money
    monitor month movie music name national network news next node north notes number object office online open option order
    package page parent partner password patch payment people permission person phone photo picture pixel player plugin point
    policy position post power press preview price print private process product profile program project property public python
    quality query question queue quick random read record region release remote report request research resource response
    result return review right root route sample school science screen script search season secret section security select
    server service session settings share shop simple site size social software source south space special sport stage standard
    start state static status storage store stream string student style summary support switch system table target task team
    template test text theme thread thumb time title token tools topic total track traffic training travel tree type united
    update upload user util valid value vendor version video view virtual volume water weather web week white widget width
    window winter wireless with woman word work world write year yellow young zone
    ajouter annee avec bonjour chez cuisine dans entreprise femme france gratuit histoire homme jeux jour maison monde nouveau
    pour prix produit quand rouge sante toujours travail ville voyage
    aber arbeit bericht bild buch deutsch einfach frage geschichte gesundheit haus jahr kinder leben mehr nachrichten neue
    schule sprache stadt strasse uber verein wasser welt werk wirtschaft zeit zwischen
    agua ahora barrio calle casa ciudad desde dinero empresa espana fecha gobierno hombre juego llegar mejor mujer mundo nombre
    noticias nuevo para pueblo que servicio tiempo trabajo usuario viaje
    api app arg auth btn cfg cmd cpu css ctx db dev dir dst env fmt gpu html id idx img init js lib log max min mgr msg num obj
    os pkg prod ptr ref req res sdk sql src srv std sys tmp tx ui url utf var vm www xml
""".split()
NOT_RANDOM = 16.27  # the battery's statistic exceeds this for one random string in a thousand
FALSE_DISCOVERIES = 0.01


def inferred_encoding(text: str) -> tuple[str, str] | None:
    """The characters to test and their alphabet, for a string that has letters; else None."""
    body = text.rstrip("=")
    if body == body.upper():
        body = body.lower()
    letters = set(body)
    if not letters & set(LOWER):
        return None
    return next(((body, a) for a in ALPHABETS if letters <= set(a)), None)


def battery(text: str, alphabet: str) -> float:
    """Departure from randomness: about chi-squared with three degrees of freedom for random strings."""
    places = {c: i for i, c in enumerate(alphabet)}
    codes = np.array([places[c] for c in text])
    n, k = len(codes), len(alphabet)
    uneven = (np.bincount(codes, minlength=k) ** 2).sum() * k / n - n
    evenness = (uneven - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = codes >= k / 2
    runs = (2 * (high[1:] != high[:-1]).sum() - (n - 1)) / math.sqrt(n - 1)
    centred = codes - (k - 1) / 2
    serial = (centred[1:] * centred[:-1]).sum() * 12 / ((k * k - 1) * math.sqrt(n - 1))
    return float(max(evenness, 0) ** 2 + runs ** 2 + serial ** 2)


def ordinary_identifier(rng: Random, joints: list[str], cases: bool) -> str:
    """Words and numbers joined together, 20 characters or more; in lower case unless ``cases``."""
    text, joint = "", rng.choice(joints)
    style = rng.choice((str.lower, str.title, str.upper)) if cases else str.lower
    while len(text) < 20:
        if rng.random() < 0.3:
            part = str(rng.choice((rng.randrange(10), rng.randrange(100), rng.randrange(1990, 2030), rng.randrange(10 ** 6), rng.randrange(10 ** 10))))
        else:
            part = style(rng.choice(WORDS))
        text += (joint if text else "") + part
    return text


@lru_cache(maxsize=None)
def likelier_as_ordinary(alphabet: str) -> dict[str, float]:
    """Per pair of characters: log probability of the second after the first in ordinary identifiers, less that in random strings.

    The generator has a fixed seed, so every task has the same table.
    """
    rng = Random(alphabet)
    joints = [c for c in "-_/+" if c in alphabet] + [""]
    pairs, single = Counter(), Counter(alphabet)
    for _ in range(ORDINARY):
        text = [c for c in ordinary_identifier(rng, joints, "A" in alphabet) if c in alphabet]
        single.update(text)
        pairs.update(zip(text, text[1:]))
    first, total = Counter(), single.total()
    for (a, _), n in pairs.items():
        first[a] += n
    return {a + b: math.log((pairs[a, b] + SMOOTHING * single[b] / total) / (first[a] + SMOOTHING) * len(alphabet))
            for a in alphabet for b in alphabet}


def p_value(text: str, alphabet: str) -> float:
    """Bound on the chance that an ordinary identifier looks as random as ``text``.

    Among strings drawn from one distribution, those that another makes x times
    as likely have a share of 1 / x at most, however large x is.  So the value
    has no floor, and one random string stands out among any number of others.
    """
    table = likelier_as_ordinary(alphabet)
    return math.exp(min(0.0, sum(table[a + b] for a, b in zip(text, text[1:]))))


def most_random(text: str) -> tuple[float, int, int] | None:
    """p-value, start and end of the most random among the string and the parts of it between slashes.

    Slashes also occur inside random strings, so the whole counts too; the value is
    raised by the number of strings tried.
    """
    spans = {(0, len(text))} | {m.span() for m in PATH_PART.finditer(text)}
    tried = [(inferred_encoding(text[start:end]), start, end) for start, end in sorted(spans)]
    tested = [(p_value(*e) if battery(*e) <= NOT_RANDOM else 1.0, start, end) for e, start, end in tried if e]
    if not tested:
        return None
    p, start, end = min(tested)
    return min(1.0, p * len(tested)), start, end


def random_strings(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans, clear of the sorted spans ``taken``, that are random rather than ordinary identifiers."""
    tested = []
    for m in CANDIDATE.finditer(text):
        at = bisect_right(taken, (m.end(), -1))
        if any(end > m.start() for _, end in taken[max(0, at - len(KINDS)):at]):
            continue
        found = most_random(m[0])
        if found:
            p, start, end = found
            tested.append((p, m.start() + start, m.start() + end))
    tested.sort()
    accepted = max((i for i, (p, *_) in enumerate(tested, 1) if p * len(tested) <= FALSE_DISCOVERIES * i), default=0)
    return [(start, end) for _, start, end in tested[:accepted]]


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then kind; spans of different kinds may overlap."""
    lower = text.lower()
    assigned = any(k in lower for k in KEYWORDS)
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if assigned else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(s, 3, e) for s, e in random_strings(text, sorted((s, e) for s, _, e in found))]
    return [(s, KINDS[k], e) for s, k, e in sorted(found)]


def written(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_random of every row of ``docs``.

    ``spans`` lists kind:start:end in code points, end exclusive; base_sha256
    covers those of the three patterns.  Null text counts as empty; only
    doc_id and text are read.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = find_secrets(text or "")
                kinds = [k for _, k, _ in spans]
                base = written([s for s in spans if s[1] != "random"])
                rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), written(spans),
                             kinds.count("random")))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return docs.select("doc_id", search("text").alias("s")).select("doc_id", "s.*")


def redact(text: str) -> str:
    """The text with each secret replaced by its kind in angle brackets; overlapping secrets become one."""
    out, at = [], 0
    for start, kind, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; null stays null and all other columns stay as they are."""
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else redact(t) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_documents(spark, folder))
