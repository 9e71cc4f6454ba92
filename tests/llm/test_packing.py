import random
import struct
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from assayflow.llm.jobs import PACKING_VOCABULARY
from assayflow.llm.packing import Packer, TokenBytes, pack_documents, plan_sequences, tokenizer_path
from tests.llm.plain import lower_bound


def fill(runs, counts):
    """Sequence contents as {sequence: [(offset, length)]}; checks that every piece has one place."""
    sequences = defaultdict(list)
    by_length = defaultdict(list)
    for run in sorted(runs):
        by_length[run.length].append(run)
    for length, count in counts.items():
        starts = [run.first for run in by_length[length]] + [count]
        assert starts[0] == 0 and starts == sorted(starts)
        for run, end in zip(by_length[length], starts[1:]):
            for t in range(end - run.first):
                sequences[run.sequence + t // run.each].append((run.offset + t % run.each * length, length))
    return sequences


def check(sequences, capacity):
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), min_size=1, max_size=12))
@settings(max_examples=150, deadline=None)
def test_plan_places_every_piece_without_gaps(counts):
    check(fill(plan_sequences(counts, 30), counts), 30)


def best_possible(lengths, capacity):
    """Fewest sequences, by trying everything."""
    best = len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {*rooms}:
            if r >= lengths[i]:
                k = rooms.index(r)
                go(i + 1, rooms[:k] + [r - lengths[i]] + rooms[k + 1:])
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
@settings(max_examples=150, deadline=None)
def test_reduction_never_costs_a_sequence(lengths):
    counts = {w: lengths.count(w) for w in set(lengths)}
    packer = Packer(counts, 20)
    packer.reduce()
    rest = sorted((w for w, n in packer.left.items() for _ in range(n)), reverse=True)
    assert packer.sequences + best_possible(rest, 20) == best_possible(sorted(lengths, reverse=True), 20)


def test_many_short_pieces_come_near_the_lower_bound():
    rng = random.Random(3)
    counts = {rng.randint(1, 1500): rng.randint(1, 500) for _ in range(1200)}
    sequences = fill(plan_sequences(counts, 4096), counts)
    check(sequences, 4096)
    lengths = [w for w, n in counts.items() for _ in range(n)]
    assert len(sequences) <= 1.01 * lower_bound(lengths, 4096) + 1


ODD = ["", None, "   \n\t ", "Plain words, and more.", "it's we'll I'M don't", "a b c\x1cd\x85e", "end<|endoftext|>of text",
       "Ünïcode ÀÉ é ΑΣ ΣΑΣ. 漢字かな ½ ² 12,345.67", "....,,,, a., b.. c,.", "x" * 3000, "word " * 5000, "same", "same", "İI ıi ß ẞ."]


def test_pieces_equal_those_of_whole_texts_and_fit(table):
    from tokenizers import Tokenizer

    path = tokenizer_path(PACKING_VOCABULARY)
    whole = Tokenizer.from_file(path)
    rows = list(enumerate(ODD)) + [(11, "same"), (None, "no id")]
    got = pack_documents(table(rows), path, 512).collect()
    want = []
    for doc_id, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 512):
            part = ids[at:at + 512]
            want.append((doc_id, at // 512, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    check(sequences, 512)


def test_empty_table(table):
    assert pack_documents(table([(1, "x")]).where("false"), tokenizer_path(PACKING_VOCABULARY)).collect() == []
    assert plan_sequences({}, 10) == []


def test_any_vocabulary_gives_its_own_tokens():
    text = "The cat's hat,  at 12.50\n\tand ÉTÉ (twice). "
    for name, by_chunk in ((PACKING_VOCABULARY, True), ("byte_bpe_50k.json", False)):
        table = TokenBytes(tokenizer_path(name))
        assert table.by_chunk == by_chunk and table.of([text, "", text]) == [table.whole(text), b"", table.whole(text)]
