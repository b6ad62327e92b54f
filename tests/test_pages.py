"""Page extraction, validation and quarantine on small pages written for the test.

The pages below are made up for the test in the two shops' layouts.
"""

import datetime as dt
import gc

import pytest

from shelfwatch import schemas
from shelfwatch.functions import pagetree
from shelfwatch.operators import extract, layouts

NBSP = " "
T0 = dt.datetime(2026, 12, 1, 0, 0, 0, 123456)


WARDROBE = {"Moss": {"34": "在庫なし", "36": "残り8点", "38": "○"}, "Ink": {"36": "SOLD OUT"}, "Sand": {"40": "残り2点"}}
STRIPED = {"Ochre": {"22cm": "残り6点"}, "Slate": {"22cm": "在庫なし", "23cm": "在庫あり"}}


def tag(name, inner, cls=None):
    return f'<{name} class="{cls}">{inner}</{name}>' if cls else f"<{name}>{inner}</{name}>"


def runway_page(name="Harbour Parka", price=tag("p", "12,650円(税込)", "proper"), stock=WARDROBE):
    """A page built from {colour: {size: status}}, its parts in sections as a shop might wrap them."""
    blocks = ""
    for colour, sizes in stock.items():
        cells = "".join(tag("li", tag("dt", size) + tag("dd", status)) for size, status in sizes.items())
        swatch = tag("div", tag("section", tag("dl", tag("dd", colour) + tag("dd", "swatch"))))
        blocks += tag("li", swatch + tag("div", tag("ul", cells, "shopping_area_ul_02"), "choose_item"))
    head = tag("p", "Salt &lt;&amp;&gt; Pine", "item_detail_brandname")
    if name is not None:
        head += tag("h1", name, "item_detail_productname")
    return tag("main", tag("article", tag("ul", blocks, "shopping_area_ul_01")) + tag("header", head) + tag("aside", price))


def zozo_page(marker="90417（ZOZO）", gap=f"{NBSP}/{NBSP}", price=tag("div", "¥8,030税込", "p-goods-information__price"), stock=STRIPED):
    blocks = ""
    for colour, sizes in stock.items():
        lines = "".join(tag("li", tag("p", f"{size}{gap}{status}", "p-goods-add-cart-stock")) for size, status in sizes.items())
        blocks += tag("dl", tag("dd", tag("ol", lines)) + tag("span", colour, "txt p-goods-add-cart__color"), "p-goods-information-action")
    spec = "".join(tag("dd", text, "p-goods-information-spec-horizontal-list__description") for text in ("wool", marker, "1（ZOZO）"))
    return tag("main", blocks + tag("dl", spec) + price + tag("h1", "Rib Socks", "p-goods-information__heading")
               + tag("div", "Tarn", "p-goods-information-brand-link__label"))


PAGES = [
    (1, "runway", "0000000123", runway_page()),
    (2, "runway", "0000000124", runway_page(price=tag("span", "6,600円(税込)", "sale_price") + tag("del", "13,200円(税込)"))),
    (3, "runway", "0000000125", runway_page(name=None)),
    (4, "runway", "0000000126", runway_page(stock={})),
    (5, "zozotown", "https://Zozo.example:443/shop/a/goods/1", zozo_page()),
    (6, "zozotown", "https://zozo.example/shop/a/goods/2", zozo_page(gap=" / ")),
    (7, "zozotown", "https://zozo.example/shop/a/goods/3", zozo_page(marker="90417(ZOZO)").replace("1（ZOZO）", "none")),
    (8, "zozotown", "https://zozo.example/shop/a/goods/4", zozo_page(price=tag("div", "￥8,030税込", "p-goods-information__price"))),
    (9, "runway", "0000000127", ""),
    (10, "mercato", "x", runway_page()),
    (11, "zozotown", "https://zozo.example/shop/a/goods/5", zozo_page(
        price=tag("div", "¥5,621税込", "p-goods-information__price--discount") + tag("span", "¥8,030", "u-text-style-strike"))),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(pid, 2026120100, shop, arg, T0, html) for pid, shop, arg, html in PAGES]
    rows.append(rows[0])  # a page stored twice
    return spark.createDataFrame(rows, schemas.PRODUCT_PAGES)


@pytest.fixture(scope="module")
def outputs(pages):
    obs, quarantine = extract.pages_to_observations(pages)
    rows = quarantine.collect()
    assert all(r.platform is not None and r.run_arg is not None and r.asof == T0 for r in rows)
    return [r.asDict() for r in obs.collect()], {r.page_id: r.reason for r in rows}


def test_regular_price_page(outputs):
    obs, _ = outputs
    rows = sorted((r for r in obs if r["page_id"] == 1), key=lambda r: r["variant_pos"])
    assert [(r["color"], r["size"], r["in_stock"], r["inventory"]) for r in rows] == [
        ("Moss", "34", True, None), ("Moss", "36", True, 8), ("Moss", "38", True, None), ("Ink", "36", False, None), ("Sand", "40", True, 2)]
    assert all(r["original_price"] == 12650.0 and r["current_price"] == 12650.0 for r in rows)
    assert rows[0]["brand"] == "Salt <&> Pine"
    assert rows[0]["url"] == "https://runway-webstore.com/ap/item/i/m/0000000123"
    assert rows[0]["item_id"] == "0000000123" and rows[0]["currency"] == "JPY" and rows[0]["asof"] == T0


def test_sale_page_takes_struck_and_sale(outputs):
    obs, _ = outputs
    rows = [r for r in obs if r["page_id"] == 2]
    assert {(r["original_price"], r["current_price"]) for r in rows} == {(13200.0, 6600.0)}


def test_second_layout(outputs):
    obs, _ = outputs
    rows = sorted((r for r in obs if r["page_id"] == 5), key=lambda r: r["variant_pos"])
    assert [(r["item_id"], r["color"], r["size"], r["in_stock"], r["inventory"]) for r in rows] == [
        ("90417", "Ochre", "22cm", True, 6), ("90417", "Slate", "22cm", False, None), ("90417", "Slate", "23cm", True, None)]
    assert rows[0]["url"] == "https://zozo.example/shop/a/goods/1"
    sale = [r for r in obs if r["page_id"] == 11]
    assert {(r["original_price"], r["current_price"]) for r in sale} == {(8030.0, 5621.0)}


def test_stamps_carry_the_page_s_own_time_and_item(pages):
    stamps = {r.page_id: tuple(r)[1:] for r in extract.stamp_observation(pages).collect()}
    assert len(stamps) == len(PAGES)
    assert all(stamps[pid][:3] == (shop, "JPY", T0) for pid, shop, _, _ in PAGES)
    assert stamps[1][3] == next(arg for pid, _, arg, _ in PAGES if pid == 1) and stamps[5][3] == "90417"


def test_copies_count_once(outputs):
    obs, _ = outputs
    assert len([r for r in obs if r["page_id"] == 1]) == 5


def test_quarantine_reasons(outputs):
    _, quarantine = outputs
    assert quarantine == {
        3: "missing_node", 6: "missing_node", 7: "missing_node", 8: "invalid_record", 9: "no_html",
        10: "unknown_platform",
    }


def test_page_without_variants_is_neither(outputs):
    obs, quarantine = outputs
    assert 4 not in quarantine and not [r for r in obs if r["page_id"] == 4]


def test_price_nodes_and_resolution(pages):
    cleaned = {r.page_id: (r.regular, r.struck, r.sale) for r in extract.price_clean(pages).collect()}
    assert cleaned[1] == ("12650", None, None)
    assert cleaned[2] == (None, "13200", "6600")
    assert cleaned[8] == ("￥8030", None, None)
    resolved = {r.page_id: (r.original_price, r.current_price, r.ok) for r in extract.price_resolve(pages).collect()}
    assert resolved[2] == ("13200", "6600", True)
    assert 10 not in resolved


def test_marker_and_stock_lines(pages):
    marked = {r.page_id: r.item_id for r in extract.item_id_from_marker(pages).collect()}
    assert marked[5] == "90417" and marked[7] is None
    lines = {(r.page_id, r.line_pos): (r.size, r.status) for r in extract.stock_lines(pages).collect()}
    assert lines[(5, 1)] == ("22cm", "在庫なし")
    assert lines[(6, 0)] == ("22cm / 残り6点", None)


def test_dispatch_is_the_union_of_layouts(pages):
    both = extract.extract(pages).count()
    assert both == extract.extract(pages, "runway").count() + extract.extract(pages, "zozotown").count()


def test_misplaced_and_cut_markup():
    """Stock lines right in a definition list, nodes that are never closed, and pages cut anywhere."""
    from shelfwatch.operators.layouts import walk_runway, walk_zozotown

    flat = zozo_page(stock={"Rust": {"S": "○", "M": "残り4点", "L": "在庫なし"}})
    for wrapper in ("<ol>", "</ol>", "<dd><li>", "</main>"):
        flat = flat.replace(wrapper, "<li>" if wrapper == "<dd><li>" else "")
    walked = walk_zozotown(flat)
    assert not walked["node_missing"]
    assert [v["stock_text"].split(NBSP)[0] for v in walked["variants"]] == ["S", "M", "L"]
    page = runway_page()
    whole = walk_runway(page)["variants"]
    seen = set()
    for end in range(0, len(page), 7):
        cut = walk_runway(page[:end])
        assert cut["variants"][:-1] == whole[: max(0, len(cut["variants"]) - 1)]
        seen.add(cut["node_missing"])
    assert seen == {True, False}


def test_every_stock_line_counts_wherever_it_stands(spark):
    """Two lines without a colour, one of them outside any list."""
    line = lambda text: tag("p", text, "p-goods-add-cart-stock")
    html = tag("div", line(f"F{NBSP}/{NBSP}○")) + tag("dl", tag("li", line("G")), "p-goods-information-action")
    frame = spark.createDataFrame([(1, 2026120100, "zozotown", "u", T0, html)], schemas.PRODUCT_PAGES)
    assert sorted(map(tuple, extract.stock_lines(frame).collect())) == [(1, 0, "F", "○"), (1, 1, "G", None)]


def test_page_table_function_matches_the_walk(spark, pages):
    from shelfwatch.functions.page_udtf import register_page_variants

    register_page_variants(spark)
    pages.dropDuplicates(["page_id"]).createOrReplaceTempView("test_pages")
    rows = spark.sql(
        "SELECT p.page_id, v.variant_pos, v.color FROM test_pages p, LATERAL page_variants(p.platform, p.html) v"
    ).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page_id, []).append((r.variant_pos, r.color))
    assert sorted(by_page[1]) == [(0, "Moss"), (1, "Moss"), (2, "Moss"), (3, "Ink"), (4, "Sand")]
    assert 9 not in by_page and 10 not in by_page
    walked = extract.extract(pages)
    assert len(rows) >= walked.count()


def test_walk_holds_few_pages_at_a_time():
    import pyarrow as pa

    columns = {c: pa.array([None] * 600, pa.string()) for c in extract.PAGE_COLUMNS} | {"page_id": pa.array(range(600))}
    schema = pa.schema({"page_id": pa.int64(), "html_state": pa.string()})
    walked = list(extract._walk_batches({}, schema)(iter([pa.RecordBatch.from_pydict(columns)])))
    assert [b.num_rows for b in walked] == [256, 256, 88]
    assert pa.Table.from_batches(walked)["page_id"].to_pylist() == list(range(600))


def test_page_trees_are_freed_at_once():
    """Nothing of a walked page waits for the garbage collector, so a worker's memory stays that of one page."""
    gc.collect()
    gc.disable()
    try:
        assert layouts.walk_runway(runway_page())["variants"]
        assert gc.collect() == 0
    finally:
        gc.enable()


@pytest.mark.parametrize("markup, classes, text", [
    ('<p class="a b">x &amp; y</p>', ["a b"], "x & y"),
    ("<P CLASS='a b'>x</P >", ["a b"], "x"),
    ('<p class="a &lt; b">x<br/>y</p>', ["a < b"], "xy"),
    ('<p class="a" id="i">x</p></p>', ["a"], "x"),
    ('<p id="i">x</p>', [None], "x"),
    ('<script>"</p>"</script><p class="">x', [""], "x"),
])
def test_tags_in_plain_and_other_forms(markup, classes, text):
    tree = pagetree.parse(markup)
    assert [p.class_attr for p in tree.find_all("p")] == classes
    assert tree.text == text
