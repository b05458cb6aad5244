"""Mines collocations: phrases whose words occur together far more often than apart.

Phrases are counted with weighted acyclic automata. Each task sorts the runs of up to four words that
begin at each word of its texts and builds an automaton of them, level by level: an arc has a word,
its weight the number of runs that begin with the words up to it. The automata are cut into prefix
ranges and dealt out by these, and the tasks of a range unite their parts and add up the weights.
Looking up the parts of a phrase is then a join of the counts with themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretable.llm.wordhash import LOWER, SpanHasher, byte_class, find_words, text_parts
from wiretable.llm.working_tables import WorkingTables

LONGEST = 4
#: Texts of about so many bytes make one automaton.
PART = 2 << 20
NOT_BLANK = ~byte_class(b" \t.,;:!?\n\x0b\x0c\r", False)
STOPS = byte_class(b".,;:!?\n\x0b\x0c\r", False)
#: Texts in the sample by which prefix ranges are chosen, and runs taken from each.
SAMPLE_TEXTS, SAMPLE_RUNS = 4000, 50

AUTOMATA = "lang string, range int, words binary, spelled array<string>, arcs array<binary>, fans array<binary>, weights binary"
COUNTS = "lang string, words array<long>, word string, n long"


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct word hashes, the runs of places therein that begin at each word, and spellings.

    A run ends with its piece of text; place 0 fills it up.
    """
    data = LOWER[data]
    rows, starts, ends = find_words(data, offsets, NOT_BLANK)
    hashes, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
    pieces = np.cumsum(STOPS[data])[starts] if len(starts) else starts
    runs = np.zeros((LONGEST, len(starts)), np.int32)
    for k in range(LONGEST):
        n = len(starts) - k
        if n > 0:
            same = (rows[k:] == rows[:n]) & (pieces[k:] == pieces[:n])
            runs[k, :n] = np.where(same, which[k:] + 1, 0)
    held = data.tobytes()
    return hashes, runs, pa.array([held[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], pa.binary()).cast(pa.string())


def unite(runs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct runs with their weights added up."""
    if not runs.shape[1]:
        return runs, weights
    high, low = ((runs[k].astype(np.uint64) << np.uint64(32)) | runs[k + 1].astype(np.uint64) for k in (0, 2))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
    return runs[:, order[new]], np.add.reduceat(weights[order], np.flatnonzero(new))


def levels(runs: np.ndarray) -> Iterator[np.ndarray]:
    """The first run of each arc, for each level of the automaton of sorted runs."""
    new = np.zeros(runs.shape[1], bool)
    new[:1] = True
    for column in runs:
        new[1:] |= column[1:] != column[:-1]
        yield np.flatnonzero(new)


def to_automaton(runs: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The words on the arcs of each level, and how many arcs follow each of them."""
    first = list(levels(runs))
    fans = [np.diff(np.searchsorted(below, above), append=len(below)) for above, below in zip(first, first[1:])]
    return [runs[k, f].tobytes() for k, f in enumerate(first)], [f.astype(np.int32).tobytes() for f in fans]


def to_runs(arcs: list[bytes], fans: list[bytes]) -> np.ndarray:
    """The sorted runs of an automaton."""
    runs = [np.frombuffer(arcs[0], np.int32)]
    for below, fan in zip(arcs[1:], fans, strict=True):
        runs = [np.repeat(column, np.frombuffer(fan, np.int32)) for column in runs] + [np.frombuffer(below, np.int32)]
    return np.array(runs)


def _language(lang: str) -> Column:
    return F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und"))


def prefix_ranges(texts: DataFrame, parts: int) -> dict[str, np.ndarray]:
    """For each language, the first runs of prefix ranges that hold about the same number of runs.

    They come from a sample of at most about `SAMPLE_TEXTS` texts, which decides only which task
    counts what. A frequent word or phrase may lie in several ranges.
    """
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_parts(batch.column("text"), 1):
                hashes, runs, _ = word_runs(data, offsets)
                some = runs[:, np.linspace(0, runs.shape[1] - 1, min(SAMPLE_RUNS, runs.shape[1])).astype(int)]
                keys = np.append(np.uint64(0), hashes)[some].T.astype(">u8").tobytes()
                width = 8 * LONGEST
                found = [keys[k : k + width] for k in range(0, len(keys), width)]
                yield pa.record_batch([pa.array([batch.column("lang")[row].as_py()] * len(found), pa.string()), pa.array(found, pa.binary())], ["lang", "run"])

    sample = texts.filter(F.rand(1) < share).mapInArrow(pick, "lang string, run binary").toArrow()
    ranges = {}
    for lang in pc.unique(sample["lang"]).to_pylist():
        runs = sorted(sample.filter(pc.equal(sample["lang"], lang))["run"].to_pylist())
        n = max(1, round(parts * len(runs) / len(sample)))
        ranges[lang] = np.array([np.frombuffer(runs[len(runs) * k // n], ">u8") for k in range(1, n)], np.uint64).reshape(-1, LONGEST)
    return ranges


def count_phrases(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """How often phrases of up to four words occur in each language, for all that do `least` times.

    Returns `lang`, `words` (their hashes; none for the number of all words), `word` (the spelling
    of a single one) and `n`.
    """
    ranges = prefix_ranges(texts, parts)
    first_range, total = {}, 0
    for lang, starts in ranges.items():
        first_range[lang] = total
        total += len(starts) + 1
    total = max(total, 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}

        def automaton(lang: str) -> Iterator[pa.RecordBatch]:
            column = pa.concat_arrays(held.pop(lang))
            sizes.pop(lang)
            for _, data, offsets in text_parts(column, PART):
                hashes, runs, spelled = word_runs(data, offsets)
                runs, weights = unite(runs, np.ones(runs.shape[1], np.int64))
                starts = ranges.get(lang, np.zeros((0, LONGEST), np.uint64))
                # As the hashes are sorted, runs of places have the order of the runs of hashes.
                cuts, keys = [0], np.append(np.uint64(0), hashes)[runs]
                for start in starts:
                    low, high = cuts[-1], runs.shape[1]
                    for k in range(LONGEST):
                        level = keys[k, low:high]
                        low, high = low + np.searchsorted(level, start[k]), low + np.searchsorted(level, start[k], "right")
                    cuts.append(int(low))
                for k, (low, high) in enumerate(zip(cuts, [*cuts[1:], runs.shape[1]])):
                    if low < high:
                        used, places = np.unique(runs[:, low:high], return_inverse=True)
                        used, places = (used[1:], places) if used[0] == 0 else (used, places + 1)
                        own = np.unique(runs[0, low:high]) - 1
                        # Every word of a phrase also begins runs, so it is spelled there only.
                        names = pc.if_else(pa.array(np.isin(used - 1, own)), spelled.take(pa.array(used - 1)), None)
                        number = first_range.get(lang, 0) + k
                        yield pa.record_batch(
                            [
                                pa.array([lang]),
                                pa.array([number], pa.int32()),
                                pa.array([hashes[used - 1].tobytes()], pa.binary()),
                                pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                                *[pa.array([x], pa.list_(pa.binary())) for x in to_automaton(places.reshape(LONGEST, -1).astype(np.int32))],
                                pa.array([weights[low:high].tobytes()], pa.binary()),
                            ],
                            ["lang", "range", "words", "spelled", "arcs", "fans", "weights"],
                        )

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                column = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                held.setdefault(lang, []).append(column)
                sizes[lang] = sizes.get(lang, 0) + column.nbytes
                if sizes[lang] >= PART:
                    yield from automaton(lang)
        for lang in list(held):
            yield from automaton(lang)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        for batch in batches:
            for lang, number, words, spelled, arcs, fans, weights in zip(*batch.columns):
                runs = to_runs(arcs.as_py(), fans.as_py())
                held.setdefault((lang.as_py(), number.as_py()), []).append((np.frombuffer(words.as_py(), np.uint64), spelled.values, runs, np.frombuffer(weights.as_py(), np.int64)))
        for lang, number in list(held):
            found = held.pop((lang, number))
            hashes = np.unique(np.concatenate([f[0] for f in found]))
            places = [np.append(0, np.searchsorted(hashes, f[0]) + 1).astype(np.int32) for f in found]
            runs, weights = unite(np.concatenate([p[f[2]] for p, f in zip(places, found)], axis=1), np.concatenate([f[3] for f in found]))
            names = np.full(len(hashes), None, object)
            for p, f in zip(places, found):
                given = f[1].is_valid().to_numpy(zero_copy_only=False)
                names[p[1:][given] - 1] = f[1].to_numpy(zero_copy_only=False)[given]
            del found
            signed = np.append(np.uint64(0), hashes).view(np.int64)
            n = runs.shape[1]
            for level, first in enumerate([np.zeros(1, np.int64), *levels(runs)]):
                total, ends = np.add.reduceat(weights, first), np.append(first[1:], n)
                # The words before a range's first and after its last run go on in other ranges.
                kept = (total >= least) | (first == 0) | (ends == n)
                kept &= runs[level - 1, first] > 0 if level else True
                first, total = first[kept], total[kept]
                phrases = pa.FixedSizeListArray.from_arrays(pa.array(signed[runs[:level, first]].T.ravel()), level).cast(pa.list_(pa.int64())) if level else pa.array([[]] * len(first), pa.list_(pa.int64()))
                word = pa.array(names[runs[0, first] - 1] if level == 1 else [None] * len(first), pa.string())
                yield pa.record_batch([pa.array([lang] * len(first), pa.string()), phrases, word, pa.array(total)], ["lang", "words", "word", "n"])

    dealt = texts.mapInArrow(build, AUTOMATA).repartitionById(total, F.col("range"))
    counts = dealt.mapInArrow(add_up, COUNTS).groupBy("lang", "words").agg(F.max("word").alias("word"), F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= least) | (F.size("words") == 0))


def mine_collocations(df: DataFrame, lang: str, text: str, parts: int, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to four words with the highest score in each language.

    A phrase that occurs `a` times, at least `least`, is cut into two parts with counts `l` and `r`
    where its score 2,000,000 * a / (l + r), rounded down, is lowest. It is dropped if a longer one
    that contains it occurs at least 0.8 times as often. Upper-case A to Z count as lower-case;
    phrases don't go over punctuation or line ends. Of equal scores the higher `a` comes first, then
    the phrase in byte order. NULL texts are empty, NULL languages are `und`.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`. An
    empty table has none. `parts` is the number of tasks that add up counts.
    """
    texts = df.select(_language(lang).alias("lang"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    counts = WorkingTables(df.sparkSession, "collocations").save(count_phrases(texts, least, parts))
    phrases = counts.filter(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))

    def parts_of(name: str) -> DataFrame:
        return counts.filter(F.size("words") > 0).select("lang", F.col("words").alias(name), F.col("n").alias(f"n_{name}"))

    # Decimals hold the products that pass 64 bits.
    def wide(column: str) -> Column:
        return F.col(column).cast("decimal(20,0)")

    longer = phrases.filter(F.size("words") > 2).select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    longer = longer.select("lang", "a", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), k -> slice(words, k, size))")).alias("words"))
    longer = longer.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "words"], "left").filter(F.col("longer").isNull() | (wide("longer") * 5 < wide("a") * 4))

    cut = kept.select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cut = cut.select("*", F.expr("slice(words, 1, k)").alias("head"), F.expr("slice(words, k + 1, size(words))").alias("rest"))
    cut = cut.join(parts_of("head"), ["lang", "head"]).join(parts_of("rest"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(n_head as decimal(20,0)) + n_rest)").alias("score")
    scored = cut.select("lang", "words", "a", F.struct(score, "k", F.col("n_head").alias("l"), F.col("n_rest").alias("r")).alias("cut"))
    scored = scored.groupBy("lang", "words").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))

    # The best of each of 64 groups are found first, so no task has to sort a whole language. Phrases
    # of equal rank stay until they are spelled.
    group = F.pmod(F.xxhash64("words"), F.lit(64))
    best = [F.desc("cut.score"), F.desc("a")]
    for keys in (["lang", group], ["lang"]):
        scored = scored.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top).drop("rank")
    spelling = counts.filter(F.size("words") == 1).select("lang", F.col("words")[0].alias("hash"), "word")
    spelled = scored.select("*", F.posexplode("words").alias("place", "hash")).join(spelling, ["lang", "hash"])
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase")
    spelled = spelled.groupBy("lang", "words").agg(F.first("a").alias("a"), F.first("cut").alias("cut"), phrase)
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    words = counts.filter(F.size("words") == 0).select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
