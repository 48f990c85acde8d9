"""The precomputed cube against sums over the lines, for every grouping, pivot and dice."""

from collections import defaultdict
from itertools import combinations, permutations

import pytest
from golden import golden_sources

from starmart.plans import cube, cube_totals
from starmart.plans import mart as mart_plan

DIMENSIONS = ("store", "document_type", "product", "year", "month")


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    """The hand-worked mart, with two products of one name."""
    src = golden_sources(spark)
    built = mart_plan.build_mart(spark, src, str(tmp_path_factory.mktemp("cube-mart")))
    same_name = built.d_products.replace("Tarte", "Bolo", "name")
    return mart_plan.Mart(**{**built.tables(), "d_products": same_name})


@pytest.fixture(scope="module")
def totals(mart):
    return cube_totals.sales_cube(mart).cache()


@pytest.fixture(scope="module")
def lines(mart):
    """Each line's member of every dimension, and its amount."""
    return [
        ({d: r[d] for d in DIMENSIONS}, r["total_amount"])
        for r in cube.star_join(mart, DIMENSIONS).select(*DIMENSIONS, "total_amount").collect()
    ]


def summed(lines, by, members=()):
    found = defaultdict(lambda: [0, 0])
    for line, amount in lines:
        if all(line[d] == v for d, v in members):
            found[tuple(line[d] for d in by)][0] += amount
            found[tuple(line[d] for d in by)][1] += 1
    return {(*k, float(total), n) for k, (total, n) in found.items()}


def test_every_grouping_sums_the_lines(totals, lines):
    found = defaultdict(set)
    for r in totals.collect():
        found[r["grouping"]].add(tuple(r)[1:])
    assert len(found) == 24
    for n in range(4):
        for members in combinations(("store", "document_type", "product"), n):
            for time in ("", "year", "month"):
                by = [*members, *([time] if time else [])]
                want = {
                    (*[row[by.index(d)] if d in by else None for d in ("store", "document_type", "product")],
                     row[by.index(time)] if time else None, *row[-2:])
                    for row in summed(lines, by)
                }
                assert found[",".join(by)] == want


@pytest.mark.parametrize(("rows", "cols"), list(permutations(DIMENSIONS, 2)))
def test_pivots_look_up_what_lines_sum_to(mart, totals, lines, rows, cols):
    want = summed(lines, (rows, cols))
    assert {tuple(r) for r in cube_totals.look_up(totals, (rows, cols)).collect()} == want
    assert {tuple(r) for r in cube.pivot_long(mart, rows, cols).collect()} == {r[:3] for r in want}


@pytest.mark.parametrize("dims", list(combinations(("store", "document_type", "product", "year"), 2)))
def test_dices_look_up_what_lines_sum_to(mart, totals, lines, dims):
    pairs = {tuple((d, line[d]) for d in dims) for line, _ in lines}
    for members in pairs:
        want = summed(lines, ("month",), members)
        assert {tuple(r) for r in cube_totals.look_up(totals, ("month",), members).collect()} == want
        assert {tuple(r) for r in cube.dice_cube(mart, list(members)).collect()} == {r[:2] for r in want}


def test_unknown_dimensions_are_refused(totals):
    with pytest.raises(ValueError, match="customer"):
        cube_totals.look_up(totals, ("customer",))
