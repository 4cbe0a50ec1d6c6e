"""Find licence notices in texts by patience alignment.

A notice is rarely quoted letter for letter. Text and template are aligned by
words: words that occur once in both are anchors, the longest run of anchors in
the same order is kept, and the gaps between them are aligned in the same way.
The share of the template's words that find a partner is its coverage. Versions
and words such as Lesser or NC must agree whatever the coverage is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.wordings import TEMPLATES

# Words that tell licences with nearly the same wording apart.
TELLING = {
    b"lesser", b"affero", b"nc", b"nd", b"sa", b"noncommercial", b"commercial", b"noderivatives", b"noderivs",
    b"derivatives", b"derivs", b"sharealike", b"alike", b"endorse", b"advertising",
}
# Names that a notice must have where its template has them.
NAMES = {b"mit", b"apache", b"bsd", b"isc", b"mozilla", b"gnu"}
# What a version number follows.
BEFORE_VERSION = TELLING | {b"version", b"v", b"license", b"by", b"attribution"}

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "array<struct<licence:string,coverage:double,first_word:int,last_word:int>>"


def words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters and digits."""
    return WORD.findall(text.lower())


def telling(text: list[bytes]) -> list[bytes]:
    """The words of a notice that tell its licence from similar ones, versions included; 2.0 counts as 2."""
    found, version = [], False
    for before, word in zip([b"", *text], text):
        part = version and word.isdigit()
        version = word.isdigit() and before in BEFORE_VERSION
        if word in TELLING or version or part and word != b"0" or (before, word) == (b"gnu", b"library"):
            found.append(word)
    return found


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in ``a`` and ``b``, rising in both."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if count_b[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if count_a[w] == 1 and w in place]
        anchors = rising(shared)
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by the first number) in which the second number rises too."""
    tops, piles, before = [], [], [None] * len(pairs)
    for i, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        tops[pile : pile + 1] = [at]
        piles[pile : pile + 1] = [i]
        before[i] = piles[pile - 1] if pile else None
    chain, i = [], piles[-1] if piles else None
    while i is not None:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def notices(text: list[bytes], templates: list[tuple[str, list[bytes], list[bytes]]], least: float) -> list[tuple]:
    """Where ``text`` quotes a template with coverage ``least`` or more: ``(licence, coverage, first, last)``.

    Every stretch of twice a template's length is aligned, each starting half of
    that after the one before, so a quotation up to the template's length lies
    whole in one of them. Matches that are spread over more than 1.5 times
    the template's length are not a quotation, nor are those whose telling words
    differ. Overlapping finds leave the one with most matched words.
    """
    there, finds = set(text), []
    for name, template, tells in templates:
        size = len(template)
        if not there.issuperset(tells) or sum(w in there for w in template) < least * size:
            continue
        for at in range(0, max(1, len(text) - size), size):
            end = at + 2 * size
            while sum((Counter(text[at:end]) & Counter(template)).values()) >= least * size:
                pairs = [(at + i, j) for i, j in align(text[at:end], template)]
                if len(pairs) < least * size:
                    break
                first, last = pairs[0][0], pairs[-1][0]
                quoted = text[first : last + 1]
                if last - first < 1.5 * size and telling(quoted) == tells and NAMES.intersection(template) <= set(quoted):
                    finds.append((len(pairs), len(pairs) / size, first, last, name))
                    break
                # The first words may belong to a similar notice right before this one.
                at = first + 1
    kept: list[tuple] = []
    for n, coverage, first, last, name in sorted(finds, key=lambda x: (-x[0], -x[1], x[2:])):
        if all(last < k[2] or first > k[3] for k in kept):
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda x: x[2])


def licence_notices(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.85,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licence notices in every document: ``id_col`` and ``licences``, an array in order of place.

    Each entry has the licence, the coverage of its template and the first and
    last word of the find (counted from 0 in runs of letters and digits). Texts without a
    notice, empty and null texts have an empty array; every input row gives one
    row, and other columns are ignored.
    """
    wordings = [(name, words(t.encode())) for name, texts in templates.items() for t in texts]
    wordings = [(name, template, telling(template)) for name, template in wordings]
    kind = pa.list_(pa.struct([
        ("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())
    ]))
    names = [f.name for f in kind.value_type]

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = [[dict(zip(names, hit)) for hit in notices(words(t or b""), wordings, least)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_col, "licences"])

    kind_of_id = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind_of_id}, licences {FOUND}")
