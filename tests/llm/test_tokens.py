"""Token files and packing against the tokenizer's own output."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandseries.llm.packing import Places, pack_documents, packing_plan
from demandseries.llm.sharding import best_fit_decreasing
from demandseries.llm.token_store import TokenFileReader, read_token_files, stored_documents, write_token_files
from demandseries.session import new_work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Plain words, twice: plain words.", None, "", "  two\n\nlines\tand a\x1ccontrol sign  ", "ÀÉ naïve Σίσυφος ΟΔΟΣ 漢字",
         "x" * 5000, "a<|endoftext|>b", "word " * 3000, "Plain words, twice: plain words."]
ROWS = [(7 - i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x")]
SCHEMA = "doc_id long, text string, start string"


def plain_ids(text, end):
    ids = Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    found = [tuple(r) for r in stored_documents(spark.createDataFrame(ROWS, SCHEMA), FILE, end_id=2).collect()]
    wanted, start = [], 0
    for doc_id, text, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain_ids(text, 2)
        wanted.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(found, key=lambda r: r[1]) == wanted


def test_one_document_can_be_read_and_damage_shows(spark, tmp_path):
    manifest = write_token_files(spark.createDataFrame(ROWS, SCHEMA), new_work_dir(spark, "tokens"), FILE, 2)
    readers = [TokenFileReader(r["file"]) for r in manifest.collect()]
    assert [ids for reader in readers for ids in reader.find(7)] == [plain_ids(TEXTS[0], 2)]
    assert read_token_files(manifest).count() == len(ROWS)
    whole = readers[0].file.read_at(readers[0].file.size(), 0)
    broken = tmp_path / "broken.zst"
    at = int(readers[0].starts[1]) - 6  # inside the first document's frame
    broken.write_bytes(whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1:])
    with pytest.raises(Exception, match="damaged|rror"):
        TokenFileReader(str(broken)).document(0)


def test_packing_places_every_token_once(spark):
    rows = pack_documents(spark.createDataFrame(ROWS, SCHEMA), FILE, sequence_tokens=64, end_id=0).collect()
    ends, pieces = defaultdict(int), defaultdict(int)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1
    for row in rows:
        pieces[row["doc_id"]] += row["length"]
        ids = plain_ids({r[0]: r[1] for r in ROWS}[row["doc_id"]], 0)
        part = ids[4 * row["start"]:4 * (row["start"] + row["length"])]
        assert row["start"] == 64 * row["piece"] and row["ids_crc32"] == zlib.crc32(part)
    assert pieces == {doc_id: len(plain_ids(text, 0)) // 4 for doc_id, text, _ in ROWS}
    assert struct.unpack("<I", plain_ids("", 0)) == (0,)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert stored_documents(empty, FILE).count() == 0
    assert pack_documents(empty, FILE).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_all_pieces_and_few_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 45, 800)
    counts = np.bincount(lengths, minlength=51)
    plan, used = packing_plan(counts), np.zeros(51, int)
    for pattern, times in plan.items():
        assert sum(length * copies for length, copies in pattern) <= 50
        for length, copies in pattern:
            used[length] += times * copies
    assert (used == counts).all()
    one_by_one = best_fit_decreasing(zip(lengths.tolist(), range(len(lengths)), strict=True), 50)
    assert sum(plan.values()) <= len(set(one_by_one.values()))
    sequence, offset = Places(plan).of(np.array([lengths[0]]), np.array([0]))
    assert 0 <= sequence[0] < sum(plan.values()) and 0 <= offset[0] <= 50 - lengths[0]
