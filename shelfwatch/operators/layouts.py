"""Shop page layouts and the adapter registry.

A layout is a page function: HTML text in, the page's raw fields out (name,
brand, the three price nodes, the marked item number, and one raw record per
colour and size). It runs on executors inside one Arrow-batched pass over the
page table; everything after it (cleaning, splitting, typing, validation) is
column expressions.

Adding a shop means registering a :class:`ShopAdapter` with its page function,
its price tokens, its sold-out text and how its item id and URL are formed.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Callable

from shelfwatch.functions.pagetree import parse, text_of

# Separator of size and status in a stock line: NBSP, slash, NBSP.
STOCK_SEPARATOR = "\u00a0/\u00a0"

# Item-number marker of the second shop: full-width parentheses.
ZOZO_MARKER = "（ZOZO）"


def empty_page() -> dict:
    return {
        "name": None, "brand": None, "regular": None, "struck": None, "sale": None,
        "marked_id": None, "node_missing": False, "variants": [], "stock_lines": [],
    }


def walk_runway(html: str) -> dict:
    """Fields of a page in the first shop's layout.

    Colour blocks are the direct ``li`` children of ``ul.shopping_area_ul_01``;
    a block's colour is its first ``div``'s first ``dl``'s first ``dd``; its
    sizes are the direct ``li`` children of ``ul.shopping_area_ul_02`` inside
    ``div.choose_item``, each with a ``dt`` size and a ``dd`` status.
    """
    out = empty_page()
    root = parse(html)
    out["name"] = text_of(root.find("h1", "item_detail_productname"))
    out["brand"] = text_of(root.find("p", "item_detail_brandname"))
    out["regular"] = text_of(root.find("p", "proper"))
    out["struck"] = text_of(root.find("del"))
    out["sale"] = text_of(root.find("span", "sale_price"))
    blocks = root.find("ul", "shopping_area_ul_01")
    if blocks is None:
        out["node_missing"] = True
        return out
    for block in blocks.child_elements("li"):
        div = block.find("div")
        dl = div.find("dl") if div is not None else None
        dd = dl.find("dd") if dl is not None else None
        chooser = block.find("div", "choose_item")
        sizes = chooser.find("ul", "shopping_area_ul_02") if chooser is not None else None
        if dd is None or sizes is None:
            out["node_missing"] = True
            return out
        color = dd.text
        for row in sizes.child_elements("li"):
            dt, status = row.find("dt"), row.find("dd")
            if dt is None or status is None:
                out["node_missing"] = True
                return out
            out["variants"].append({"color": color, "size": dt.text, "status": status.text, "stock_text": None})
    return out


def walk_zozotown(html: str) -> dict:
    """Fields of a page in the second shop's layout.

    One ``dl.p-goods-information-action`` per colour, its colour in the span
    whose class is exactly ``txt p-goods-add-cart__color``, and one stock line
    ``p.p-goods-add-cart-stock`` per ``li`` at any depth (split into size and
    status later, as a column). The item number is the text before the marker
    in the first spec description that has it.
    """
    out = empty_page()
    root = parse(html)
    out["brand"] = text_of(root.find("div", "p-goods-information-brand-link__label"))
    out["name"] = text_of(root.find("h1", "p-goods-information__heading"))
    out["regular"] = text_of(root.find("div", "p-goods-information__price"))
    out["struck"] = text_of(root.find("span", "u-text-style-strike"))
    out["sale"] = text_of(root.find("div", "p-goods-information__price--discount"))
    out["stock_lines"] = [p.text for p in root.find_all("p", "p-goods-add-cart-stock")]
    for dd in root.find_all("dd", "p-goods-information-spec-horizontal-list__description"):
        text = dd.text
        idx = text.find(ZOZO_MARKER)
        if idx >= 0:
            out["marked_id"] = text[:idx]
            break
    for block in root.find_all("dl", "p-goods-information-action"):
        span = block.find("span", exact_class="txt p-goods-add-cart__color")
        if span is None:
            out["node_missing"] = True
            return out
        color = span.text
        for row in block.find_all("li"):
            line = row.find("p", "p-goods-add-cart-stock")
            if line is None:
                out["node_missing"] = True
                return out
            out["variants"].append({"color": color, "size": None, "status": None, "stock_text": line.text})
    return out


@dataclass(frozen=True)
class ShopAdapter:
    """How one shop's pages become raw variant records.

    ``walk`` is the page function. ``price_tokens`` lists, per price node
    (``regular``, ``struck``, ``sale``), the substrings removed in order.
    ``sold_out`` is the status text meaning not in stock. ``item_id_from`` is
    ``"target"`` (the fetch target is the item id) or ``"marker"`` (the page's
    marked item number). ``url_prefix`` builds the item URL from the item id;
    when it is None the fetch target itself is the URL. ``stock_lines`` says the
    page gives one combined ``size / status`` text per variant, split at the first of
    ``stock_separators`` that it has. ``transform``,
    when given, is a ``DataFrame -> DataFrame`` step applied to the shop's raw
    records (same columns) before they are validated.
    """

    name: str
    walk: Callable[[str], dict]
    price_tokens: dict[str, tuple[str, ...]]
    sold_out: str
    item_id_from: str = "target"
    url_prefix: str | None = None
    stock_lines: bool = False
    stock_separators: tuple[str, ...] = (STOCK_SEPARATOR,)
    transform: Callable | None = None
    extra: dict = field(default_factory=dict)


# Removed from price texts: thousands separators, currency and tax labels.
RUNWAY_PRICE_TOKENS = (",", "円(税込)")
ZOZO_PRICE_TOKENS = ("¥", "税込", ",")
ZOZO_STRUCK_TOKENS = ("¥", ",")

RUNWAY = ShopAdapter(
    name="runway",
    walk=walk_runway,
    price_tokens={"regular": RUNWAY_PRICE_TOKENS, "struck": RUNWAY_PRICE_TOKENS, "sale": RUNWAY_PRICE_TOKENS},
    sold_out="SOLD OUT",
    item_id_from="target",
    url_prefix="https://runway-webstore.com/ap/item/i/m/",
)

ZOZOTOWN = ShopAdapter(
    name="zozotown",
    walk=walk_zozotown,
    price_tokens={"regular": ZOZO_PRICE_TOKENS, "struck": ZOZO_STRUCK_TOKENS, "sale": ZOZO_PRICE_TOKENS},
    sold_out="在庫なし",
    item_id_from="marker",
    url_prefix=None,
    stock_lines=True,
)

# The second shop's layout with what it has changed since: a full-width yen sign in prices,
# and plain spaces around the slash of some stock lines.
ZOZOTOWN_REVISED = replace(
    ZOZOTOWN,
    price_tokens={node: ("￥", *tokens) for node, tokens in ZOZOTOWN.price_tokens.items()},
    stock_separators=(STOCK_SEPARATOR, " / "),
)


class Registry:
    """The shops known to a job, by exact platform name."""

    def __init__(self, adapters: list[ShopAdapter] | None = None):
        self._adapters: dict[str, ShopAdapter] = {}
        for a in adapters or []:
            self.register(a)

    def register(self, adapter: ShopAdapter) -> "Registry":
        self._adapters[adapter.name] = adapter
        return self

    def with_adapter(self, adapter: ShopAdapter) -> "Registry":
        return Registry(list(self._adapters.values()) + [adapter])

    def __getitem__(self, name: str) -> ShopAdapter:
        return self._adapters[name]

    def __contains__(self, name: str) -> bool:
        return name in self._adapters

    @property
    def names(self) -> list[str]:
        return list(self._adapters)

    @property
    def adapters(self) -> list[ShopAdapter]:
        return list(self._adapters.values())

    def walkers(self) -> dict[str, Callable[[str], dict]]:
        return {a.name: a.walk for a in self._adapters.values()}


def default_registry() -> Registry:
    return Registry([RUNWAY, ZOZOTOWN])
