"""Document fingerprints that tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest is
added to one cell in each of three tables, and a cell holds the count and the
sums of its digests and of their checksums. Subtracting two sketches cancels
the paragraphs that both texts have. What is left is peeled: a cell with a
single digest gives it away, removing it frees other cells, and so on until all
cells are empty and the differing digests are known.

If more paragraphs differ than the cells can hold, the attempt is repeated with
more of them: the digests are dealt into several sketches by their hash, and
only sketches that fail again grow further. How many are needed follows from the
sketch itself. Digests are evenly spread numbers, so the squares of the sums that
are left in the cells, taken about the mean, grow with the number of differing
ones. If that estimate is beyond what a sketch can hold, it is not peeled first.
A digest that occurs several times is peeled at once with its count. Everything
is one Spark expression over arrays, so rows never leave their partition and
nothing is stored in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLES, SLOTS = 3, 8
#: Differing digests that a sketch can nearly always give back, and how many it
#: gets when digests are dealt into up to ``MOST_PARTS`` sketches.
HOLDS, AIM, MOST_PARTS = 18, 14, 32
#: Rounds of peeling; a sketch that can be emptied needs far fewer.
ROUNDS = 10
#: Times a sketch can grow: enough for any number of paragraphs.
LEVELS = 16
#: Paragraphs end at line breaks and after sentences.
BREAKS = r"[\n ](?<=\n|[.!?\u0964\u06d4\u061f] )"
#: Characters from which a paragraph is split further.
LONG = 250
#: A long paragraph is split after words whose hash is a multiple of ``EVERY``,
#: so that an edit moves only the places near it, and after ``MOST`` words
#: without such a place.
EVERY, MOST = 12, 36
#: A word with the space after it. In scripts written without spaces every
#: character counts as a word, and longer words than 32 characters as several.
_UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\uff00-\uffef\x{20000}-\x{3ffff}"
WORD = rf"(?:[^\s{_UNSPACED}]{{1,32}}|[{_UNSPACED}])\s*|\s+"


def paragraph_digests(text: Column | str) -> Column:
    """A 40-bit digest of each paragraph, without blank ones; none for null."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda p: F.trim(p) != "")
    digest = lambda p: F.shiftrightunsigned(F.xxhash64(p), 24)
    return F.flatten(F.transform(parts, lambda p: F.when(F.length(p) < LONG, F.array(digest(p))).otherwise(
        F.transform(_stretches(F.regexp_extract_all(p, F.lit(WORD), F.lit(0))), digest)
    )))


def _stretches(words: Column) -> Column:
    """An array of words as an array of shorter ones."""

    def split(words: Column) -> Column:
        n = F.size(words)
        ends = F.filter(F.transform(words, lambda w, i: F.when(F.xxhash64(w) % EVERY == 0, i + 1)), lambda i: i < n)
        starts = F.concat(F.array(F.lit(0)), ends)
        return F.flatten(F.zip_with(starts, F.concat(ends, F.array(n)), lambda start, end: F.transform(
            F.sequence(start, end - 1, F.lit(MOST)), lambda i: F.slice(words, i + 1, F.least(F.lit(MOST), end - i))
        )))

    return F.transform(F.array(words), split)[0]


_NONE = "cast(array() as array<struct<k: bigint, n: bigint>>)"
_NO_PAIRS = "cast(array() as array<struct<a: array<bigint>, b: array<bigint>>>)"
#: One bit for each cell.
_CELLS = f"array({', '.join(str(1 << i) for i in range(TABLES * SLOTS))})"


def _let(name: str, value: str, then: str) -> str:
    """SQL that computes a value once and uses it under a name. An aggregate over
    nothing hands the value on as it is, where ``transform`` copies results."""
    return f"aggregate(cast(array() as array<int>), {value}, ({name}, nothing) -> {name}, {name} -> {then})"


def _cells_of(hashed: str) -> str:
    """The bits of the cells that a hash falls into, one in each table."""
    return " | ".join(f"shiftleft({1 << SLOTS * t}, cast(shiftrightunsigned({hashed}, {3 * t}) & {SLOTS - 1} as int))" for t in range(TABLES))


def _item(digest: str, count: str, level: str) -> str:
    return _let("h", f"xxhash64({digest}, {level})", f"named_struct('k', {digest}, 'n', {count}, 'at', {_cells_of('h')}, 'c', shiftrightunsigned(h, 24))")


def _filled(items: str) -> str:
    """SQL for the cells that hold an array of items."""
    return _let("items", items, f"""transform({_CELLS}, b -> aggregate(
        filter(items, x -> (x.at & b) != 0), named_struct('b', b, 'n', 0L, 's', 0L, 'c', 0L),
        (a, x) -> named_struct('b', a.b, 'n', a.n + x.n, 's', a.s + x.n * x.k, 'c', a.c + x.n * x.c)))""")


def sketch(digests: str) -> str:
    """SQL for the cells of an array of digests."""
    return _filled(f"transform({digests}, k -> {_item('k', '1L', '0')})")


def _subtract(a: str, b: str) -> str:
    return f"zip_with({a}, {b}, (x, y) -> named_struct('b', x.b, 'n', x.n - y.n, 's', x.s - y.s, 'c', x.c - y.c))"


def _peel(cells: str, level: str) -> str:
    """SQL for what remains of the cells and the digests found, each with its
    count: above 0 if the first text has more of it, below if the second."""
    alone = f"c.n != 0 and c.s % c.n = 0 and c.c % c.n = 0 and shiftrightunsigned(xxhash64(c.s div c.n, {level}), 24) = c.c div c.n"
    # A digest that is alone in several cells is taken from the first of them.
    items = f"transform(single, c -> named_struct('b', c.b, 'item', {_item('c.s div c.n', 'c.n', level)}))"
    firsts = _let("bits", "aggregate(single, 0, (m, c) -> m | c.b)", f"filter({items}, p -> (p.item.at & bits & (p.b - 1)) = 0)")
    peeled = _let("single", f"filter(state.cells, c -> {alone})", f"transform({firsts}, p -> p.item)")
    taken = "aggregate(filter(peeled, p -> (p.at & c.b) != 0), c, (a, p) -> named_struct('b', a.b, 'n', a.n - p.n, 's', a.s - p.n * p.k, 'c', a.c - p.n * p.c))"
    rest = _not_empty(f"transform(state.cells, c -> {taken})")
    then = f"""if(size(peeled) = 0, named_struct('cells', state.cells, 'found', state.found, 'over', true), named_struct(
        'cells', {rest}, 'found', concat(state.found, transform(peeled, p -> named_struct('k', p.k, 'n', p.n))), 'over', false))"""
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {_not_empty(cells)}, 'found', {_NONE}, 'over', false), (state, round) ->
        if(state.over, state, {_let('peeled', peeled, then)}))"""


def _not_empty(cells: str) -> str:
    return f"filter({cells}, c -> c.n != 0 or c.s != 0 or c.c != 0)"


def _estimate(cells: str) -> str:
    """SQL for about how many digests differ. Digests and their checksums are
    numbers of 40 bits; the variance of one is 2**80 / 12."""
    square = lambda total: f"pow(({total} - c.n * {float(1 << 39)}D) / {float(1 << 40)}D, 2)"
    return f"aggregate({cells}, 0D, (sum, c) -> sum + {square('c.s')} + {square('c.c')}) * {12 / (2 * TABLES)}D"


def _attempt(cells: str, a: str, b: str, level: str, first: bool = False) -> str:
    """SQL for one attempt: the digests found, or the two arrays dealt into
    parts for the next one. Only a first attempt may be left out; later ones may
    hold a single digest many times, which looks like many."""
    dealt = lambda side: f"transform({side}, k -> named_struct('k', k, 'part', pmod(shiftrightunsigned(xxhash64(k, {level}), {3 * TABLES}), parts)))"
    part = lambda side: f"transform(filter({side}_parts, x -> x.part = i), x -> x.k)"
    pairs = f"filter(transform(sequence(0, parts - 1), i -> named_struct('a', {part('a')}, 'b', {part('b')})), p -> size(p.a) + size(p.b) > 0)"
    count = f"cast(greatest(2, least({MOST_PARTS}, ceil(differing / {AIM}))) as int)"
    grown = f"named_struct('found', {_NONE}, 'parts', {_let('parts', count, _let('a_parts', dealt(a), _let('b_parts', dealt(b), pairs)))})"
    peeled = _let("end", _peel("cells", level), f"""if(size(end.cells) = 0,
        named_struct('found', end.found, 'parts', {_NO_PAIRS}), {grown})""")
    return _let("cells", cells, _let("differing", _estimate("cells"), f"if(differing > {HOLDS}, {grown}, {peeled})" if first else peeled))


def with_sketches(texts: DataFrame, *digest_cols: str) -> DataFrame:
    """``texts`` with the sketch of each digest column, as ``<column>_sketch``."""
    return texts.withColumns({f"{c}_sketch": F.expr(sketch(c)) for c in digest_cols})


def fingerprint(sketch_col: str) -> Column:
    """A sketch as text; equal for equal texts."""
    return F.expr(f"array_join(transform({sketch_col}, c -> concat_ws('.', c.n, lower(hex(c.s)), lower(hex(c.c)))), ' ')")


def difference(a: str, b: str) -> str:
    """SQL for the digests in which two columns of digests differ, with their
    counts (above 0: more of them in the first). Starts from their sketches."""
    signed = lambda side, count: f"transform(p.{side}, k -> {_item('k', count, 'level')})"
    again = _attempt(_filled(f"concat({signed('a', '1L')}, {signed('b', '-1L')})"), "p.a", "p.b", "level")
    grown = _let("tried", f"transform(state.parts, p -> {again})", "named_struct('found', concat(state.found, flatten(tried.found)), 'parts', flatten(tried.parts))")
    return f"""aggregate(sequence(1, {LEVELS}), {_attempt(_subtract(f'{a}_sketch', f'{b}_sketch'), a, b, '0', first=True)},
        (state, level) -> if(size(state.parts) = 0, state, {grown}), state -> state.found)"""


def likeness(a: str, b: str) -> Column:
    """Share of paragraphs that two columns of digests have in common: 1 for
    equal texts, two empty ones too."""
    both, apart = f"(size({a}) + size({b}))", f"aggregate({difference(a, b)}, 0L, (n, d) -> n + abs(d.n))"
    return F.expr(_let("apart", apart, f"if({both} = 0, 1D, cast(({both} - apart) / ({both} + apart) as double))"))
