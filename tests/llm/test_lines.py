from collections import defaultdict

from shelfwatch.llm.lines import documents_without_boilerplate, remove_boilerplate


def test_documents_match_a_plain_count(spark, sf001):
    """Equals counting the sites and different texts of every line one by one."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    sites, texts = defaultdict(set), defaultdict(set)
    for r in rows:
        lines = frozenset(x.strip(" ") for x in r.text.split("\n")) - {""}
        for x in lines:
            sites[x].add(r.source)
            texts[x].add(lines)
    gone = {x for x in sites if len(sites[x]) >= 5 and len(texts[x]) >= 5}
    assert gone
    found = {r.doc_id: r for r in documents_without_boilerplate(spark, sf001).collect()}
    for r in rows:
        kept = [x for x in r.text.split("\n") if x.strip(" ") not in gone]
        assert found[r.doc_id].text == "\n".join(kept)
        assert found[r.doc_id].n_removed == r.text.count("\n") + 1 - len(kept)


def test_blocks_of_lines_go_whatever_their_hashes(spark):
    """Blocks of one to ten lines, each on five sites above one line of the site's own."""
    rows = [(5 * block + site, "\n".join([*(f"block {block} line {i}" for i in range(1 + block % 10)), f"own {block} {site}"]), f"s{site}")
            for block in range(40) for site in range(5)]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {5 * block + site: (f"own {block} {site}", 1 + block % 10) for block in range(40) for site in range(5)}


def test_copies_odd_rows_and_clashing_columns(spark):
    rows = [(i, f"own line {i}\n All rights. \n\nmore {i}", f"s{i}", 7) for i in range(6)]
    rows += [(10 + i, "a copied article\nwith two lines", f"s{i}", 7) for i in range(6)]
    rows += [(None, None, None, None), (20, "", "s1", 1), (21, "All rights.", "s1", 1), (21, "All rights.", "s1", 1), (22, "x\n" * 50000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int")
    out = remove_boilerplate(docs)
    assert out.columns == docs.columns
    found = defaultdict(list)
    for r in out.collect():
        found[r.doc_id].append((r.text, r.n_removed))
    assert found[3] == [("own line 3\n\nmore 3", 1)]
    assert found[12] == [("a copied article\nwith two lines", 0)]
    assert found[21] == [("", 1)] * 2 and found[None] == [(None, 0)] and found[20] == [("", 0)]
    assert found[22] == [("x\n" * 50000, 0)]
    assert remove_boilerplate(docs.limit(0)).count() == 0
