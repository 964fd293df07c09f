"""Benchmark items that repeat themselves."""

from cohortlens.llm.decontamination import Benchmark


def words(name: str, count: int) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def test_item_of_one_repeated_line_is_found():
    item = " ".join([words("w", 8)] * 7)
    assert [m["covered"] for m in Benchmark([(1, item)]).matches(item, 0.8)] == [56]


def test_equal_passages_apart_count_as_often_as_they_occur():
    p, q = words("p", 20), words("q", 10)
    block = Benchmark([(1, f"{p} {q} {p}")])
    assert [m["covered"] for m in block.matches(f"{p} x {q} y {p} z {p}", 0.8)] == [50]
    assert block.matches(f"{p} x {q}", 0.8) == []
