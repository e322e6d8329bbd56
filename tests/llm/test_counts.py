import numpy as np

from ledgerline.llm.counts import packed, reported, restored, short, sums, totals, unpacked


def test_packed_items_come_back():
    rng = np.random.default_rng(5)
    for buckets in (1, 7, 64):
        for size in (0, 1, 1000):
            items = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64, endpoint=False))
            if size:
                items = np.union1d(items, np.array([0, 2 ** 64 - 1], np.uint64))
            for bucket in range(buckets):
                own = items[items % np.uint64(buckets) == bucket]
                assert np.array_equal(unpacked(packed(own, buckets), bucket, buckets), own)


def test_blocks_exchange_rows_only_where_they_have_items(spark):
    blocks = 50
    blocked = spark.createDataFrame([(b, i) for b in range(blocks) for i in (b, b + 1)], "block int, item long")

    def report(rows):
        return {0: np.unique(rows["item"].to_numpy().astype(np.uint64), return_counts=True)}

    reports = reported(blocked, blocks, report)
    answers = totals(reports, blocks).collect()
    assert len(answers) == 2 * blocks
    found = {(r["block"], r["bucket"]): restored(r["totals"], np.uint32).tolist() for r in answers}
    assert found[0, 0] == [1] and found[0, 1] == [2] and found[49, 0] == [1] and found[49, 49] == [2]
    assert tuple(sums(reports, blocks).first()) == (100, 51, 2)


def test_short_hashes_keep_more_bits_for_more_blocks():
    largest = np.array([2 ** 64 - 1], np.uint64)
    assert [int(short(largest, blocks)[0]).bit_length() for blocks in (1, 100, 2 ** 23, 2 ** 30)] == [41, 47, 64, 64]
