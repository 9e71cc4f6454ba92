"""Encoding by the automaton against the tokenizers library and a plain merging loop."""

import random

import pytest

from assayflow.llm.jobs import BYTE_VOCABULARY, PACKING_VOCABULARY
from assayflow.llm.merge_automaton import CLOSED, LONG, Codec, MergeAutomaton, codec, decode_documents, encode_documents
from assayflow.llm.packing import tokenizer_path


def merged(word, merges):
    """Apply one merge after the other, each from left to right."""
    for a, b, c in merges:
        at, out = 0, []
        while at < len(word):
            pair = word[at:at + 2] == [a, b]
            out.append(c if pair else word[at])
            at += 1 + pair
        word = out
    return word


def test_automaton_accepts_only_what_the_merges_make():
    rng = random.Random(2)
    for _ in range(60):
        spelled, merges = {0: (0,), 1: (1,), 2: (2,)}, []
        while len(merges) < 12:
            a, b = rng.choice(list(spelled)), rng.choice(list(spelled))
            if (text := spelled[a] + spelled[b]) not in spelled.values() and len(text) < 7:
                merges.append((a, b, len(spelled)))
                spelled[len(spelled)] = text
        automaton = MergeAutomaton([0, 1, 2], merges)
        for _ in range(60):
            word = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
            paths = [(0, 0, [])]  # place, state, tokens
            complete = []
            while paths:
                at, state, tokens = paths.pop()
                if at == len(word):
                    complete.append(tokens)
                for token, text in spelled.items():
                    if tuple(word[at:at + len(text)]) == text and at < len(word) and (after := automaton.step(state, token)) != CLOSED:
                        paths.append((at + len(text), after, [*tokens, token]))
            assert complete == [merged(word, merges)]


def test_merges_must_build_on_each_other():
    with pytest.raises(ValueError, match="merge 1"):
        MergeAutomaton([0, 1], [(0, 2, 3)])


def odd_texts():
    rng = random.Random(4)
    mixed = ["".join(rng.choice("ab \n\t\x1c!'s　é1中Σ.,") for _ in range(rng.randint(1, 80))) for _ in range(200)]
    return [None, "", " ", "  \n ", "It's we'll I'M don't.", "a<|endoftext|> b  <|endoftext|>", "<|endoftext", "x" * (LONG + 1),
            "abcé" * 5000, "word, " * 5000, "same", "same", " lead", "trail ", "a\r\n\r\n b", "½ ² 12,345.67 €", "👩‍👩‍👧 ok", *mixed]


def test_ids_and_texts_equal_the_library_s(table):
    from tokenizers import Tokenizer

    path = tokenizer_path(BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    docs = table([*enumerate(odd_texts()), (3, "no other row"), (None, "no id")])
    got = decode_documents(encode_documents(docs, path), path).collect()
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.ids)) for r in got)
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in got)
    both = encode_documents(docs, path, decoded_col="decoded").collect()
    assert sorted(map(repr, both)) == sorted(map(repr, got))
    assert encode_documents(docs.where("false"), path).count() == 0


def test_part_of_a_character_decodes_to_its_replacement():
    known = codec(tokenizer_path(BYTE_VOCABULARY))
    byte = next(i for i, label in known.labels.items() if label == b"\xe4")
    assert known.decode([byte]) == "\ufffd" and known.decode([]) == ""


def test_other_kinds_of_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        Codec(tokenizer_path(PACKING_VOCABULARY))
