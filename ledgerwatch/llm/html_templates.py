"""Extract the main text of web pages by inferring each host's template, following Arasu and Garcia-Molina (2003).

1. A token's *occurrence vector* holds its count in each page of its host (see ``html_tokens``). Frequent tokens with
   equal vectors form an *equivalence class*: they were most likely generated by the same template fragment.
2. A class is *valid* if it contains markup, its tokens appear in the same order in every occurrence, and it nests with
   the other classes, so that each occurrence lies within a single gap of an outer class. An invalid class is split by
   element, and the resulting classes are validated again.
3. The valid classes form the template. Their text is boilerplate, and the gaps between their tokens are *slots*.
4. The article body is the innermost slot that contains most of the host's remaining text. A title or an ``<article>``
   tag only decides between slots that have a significant share. Sibling prose slots under the same title are also part
   of the article. Within the article, link-heavy slots, trailing records with an author, and elements that the markup
   identifies as ads, comments or similar are excluded.

A layout used by only a small share of a host's pages gets its own template. If there are too few pages to infer any
template, slots are weighted by the page's own text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from ledgerwatch.llm.html_tokens import HEADING_TAGS, PROSE_TAGS, Element, Page, Run
from ledgerwatch.llm.shards import materialize_compressed
from ledgerwatch.llm.text import make_text_udf
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import release

_MAIN_SHARE, _TITLED_SHARE = 0.5, 0.25
_LINK_DENSITY_THRESHOLD = 0.5

# Minimum length for bare text between the title and the body to count as a lead paragraph rather than a byline.
_LEAD_CHARS = 60

# Content that authors embed in a single step or list item. These tags do not make it a multi-field record.
_EMBEDDED_CONTENT_TAGS = frozenset("dd dt figcaption figure li pre td th".split())

# Matches the start tags that define a page's layout, up to the end of the first class name or the first digit in it.
_LAYOUT_TAG_PATTERN = r"""(?i)<(?:article|aside|div|footer|header|main|nav|table)\b(?:[^<>]{0,200}?\bclass=["']?[a-z_-]*)?"""

_PAGE_SUMMARY_SCHEMA = """sequence array<long>,
    tokens array<struct<token: long, element: long, n: int, prose: long, chars: long, link_chars: long>>"""


class _TemplateToken(NamedTuple):
    """A template token. For an element, holds its mean prose length per page, link density and whether it repeats."""

    token: int
    prose: float
    link_share: float
    repeats: bool


def _count_prose_chars(page: Page, runs: list[Run]) -> Counter:
    """Count the characters of ``runs`` in each element's subtree, excluding links and boilerplate elements."""
    direct_chars = Counter()
    for run in runs:
        if not run.element.is_furniture:
            direct_chars[run.element] += len(run.text) - run.link_chars
    return page.totals(direct_chars)


def _sum_by_role(per_element: Counter) -> Counter:
    totals = Counter()
    for element, value in per_element.items():
        totals[element.role] += value
    return totals


def _count_chars_by_role(runs: list[Run]) -> tuple[Counter, Counter]:
    chars, link_chars = Counter(), Counter()
    for run in runs:
        chars[run.element.role] += len(run.text)
        link_chars[run.element.role] += run.link_chars
    return chars, link_chars


def _summarize_page(html: str) -> dict:
    page = Page(html)
    token_counts = Counter(page.sequence)
    prose_chars = _sum_by_role(_count_prose_chars(page, page.runs))
    chars, link_chars = _count_chars_by_role(page.runs)
    roles = {e.role for e in page.elements[1:]}
    role_by_token = {run.token: run.element.role for run in page.runs}
    markup_tokens = [
        (
            role,
            role,
            token_counts[role],
            prose_chars[role],
            chars[role],
            link_chars[role],
        )
        for role in roles
    ]
    text_tokens = [
        (token, role, token_counts[token], 0, 0, 0)
        for token, role in role_by_token.items()
    ]
    return {"sequence": page.sequence, "tokens": markup_tokens + text_tokens}


def _summarize_batch(pages: pa.Array) -> pa.Array:
    int64_fields = [
        (name, pa.int64())
        for name in ("token", "element", "prose", "chars", "link_chars")
    ]
    token_type = pa.struct([*int64_fields[:2], ("n", pa.int32()), *int64_fields[2:]])
    summary_type = pa.struct(
        [("sequence", pa.list_(pa.int64())), ("tokens", pa.list_(token_type))]
    )
    return pa.array(map(_summarize_page, pages.to_pylist()), summary_type)


def hash_class_orders(
    sequence: list[int], class_by_token: dict[int, int]
) -> dict[int, int]:
    """Map each class in a page to a hash of its token order, or to 0 if it is out of order or improperly nested.

    If two classes overlap without nesting, the smaller one is marked invalid, or the later one if they are equal in size.
    """
    classified_tokens = [
        (class_by_token[token], token) for token in sequence if token in class_by_token
    ]
    tokens_by_class = defaultdict(list)
    for class_id, token in classified_tokens:
        tokens_by_class[class_id].append(token)
    patterns = {
        class_id: list(dict.fromkeys(tokens))
        for class_id, tokens in tokens_by_class.items()
    }
    invalid = {
        class_id
        for class_id, tokens in tokens_by_class.items()
        if tokens != patterns[class_id] * (len(tokens) // len(patterns[class_id]))
    }

    open_classes = []
    for class_id, token in classified_tokens:
        if class_id in invalid:
            continue
        if token == patterns[class_id][0]:
            open_classes.append(class_id)
        while open_classes[-1] != class_id and len(patterns[open_classes[-1]]) <= len(
            patterns[class_id]
        ):
            invalid.add(open_classes.pop())
        if open_classes[-1] != class_id:
            invalid.add(class_id)
        if class_id in invalid or token == patterns[class_id][-1]:
            open_classes.remove(class_id)
    return {
        class_id: 0 if class_id in invalid else hash(tuple(pattern)) | 1
        for class_id, pattern in patterns.items()
    }


def _map_cached_by_family[T](
    families: pa.Array, lists: pa.Array, parse: Callable[[list[dict]], T]
) -> Iterator[T]:
    """Apply ``parse`` to each row's list, caching by family because all rows of a family have the same list."""
    cache = {}
    for row_idx, family in enumerate(families.to_pylist()):
        if family not in cache:
            cache[family] = parse(lists[row_idx].as_py() or [])
        yield cache[family]


def _hash_class_orders_batch(
    families: pa.Array, sequences: pa.Array, candidates: pa.Array
) -> pa.Array:
    def build_class_map(tokens: list[dict], level: str) -> dict[int, int]:
        end_tag_classes = {
            token["token"] + 1: token[level]
            for token in tokens
            if token["token"] == token["element"]
        }
        markup_classes = set(end_tag_classes.values())
        return end_tag_classes | {
            token["token"]: token[level]
            for token in tokens
            if token[level] in markup_classes
        }

    class_maps_per_row = _map_cached_by_family(
        families,
        candidates,
        lambda tokens: [
            build_class_map(tokens, "whole"),
            build_class_map(tokens, "split"),
        ],
    )
    order_hashes = [
        [
            order
            for class_map in class_maps
            for order in hash_class_orders(
                sequence.values.to_numpy().tolist(), class_map
            ).items()
        ]
        for sequence, class_maps in zip(sequences, class_maps_per_row, strict=True)
    ]
    return pa.array(
        order_hashes,
        pa.list_(pa.struct([("name", pa.int64()), ("pattern", pa.int64())])),
    )


def _get_subtree_elements(page: Page, roots: set[Element]) -> set[Element]:
    subtree = set(roots)
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _drop_trailing_records(
    page: Page, free: list[Run], template: dict[int, _TemplateToken]
) -> list[Run]:
    """Drop records after the main text, such as comments: repeated elements with several fields and no heading.

    A heading that only introduces such records is dropped too.
    """
    parents = [element for element in page.elements if element.children]
    containers = [
        e
        for e in parents
        if e.tag in ("article", "div") or (e.tag == "li" and not e.is_plain)
    ]
    role_counts = Counter(c.role for c in containers)
    containers = {
        c
        for c in containers
        if role_counts[c.role] > 1 or (c.role in template and template[c.role].repeats)
    }
    if not containers:
        return free
    fields, container_of = defaultdict(set), {}
    for element in page.elements:
        container_of[element] = container_of.get(element.parent) or (
            element if element in containers else None
        )
    for run in page.runs:
        if (
            run.element.tag not in _EMBEDDED_CONTENT_TAGS
            or run.element is container_of[run.element]
        ):
            fields[container_of[run.element]].add(run.element.role)
    with_heading = {
        container_of[run.element] for run in free if run.element.tag in HEADING_TAGS
    }
    records = {c for c in containers - with_heading if len(fields[c]) > 1}

    in_record = [container_of[run.element] in records for run in free] + [False]
    body_runs = [
        run
        for run in free
        if container_of[run.element] not in records
        and run.element.tag not in HEADING_TAGS
    ]
    if not body_runs:
        return free
    body_role = max(body_runs, key=lambda run: len(run.text)).element.role
    last_body_idx = max(
        i for i, run in enumerate(free) if run.element.role == body_role
    )
    return [
        run
        for i, run in enumerate(free)
        if i <= last_body_idx or not in_record[i + (run.element.tag in HEADING_TAGS)]
    ]


class _ContentSlots:
    """A page's elements, weighted by the amount of non-template text they contain."""

    def __init__(
        self, page: Page, free: list[Run], template: dict[int, _TemplateToken]
    ):
        self.page, self.template = page, template
        self.own = _count_prose_chars(page, free)
        self.n_runs = page.totals(Counter(run.element for run in free))
        self.own_by_role = _sum_by_role(self.own)
        self.with_fixed = _sum_by_role(_count_prose_chars(page, page.runs))
        self.titled = page.totals(
            Counter(element.parent for element in self.n_runs if element.tag == "h1")
        )
        semantic_elements = [
            element for element in self.n_runs if element.tag in ("article", "main")
        ]
        role_counts = Counter(element.role for element in semantic_elements)
        self.marked = page.totals(
            Counter(
                e
                for e in semantic_elements
                if role_counts[e.role] == 1 or e in self.titled
            )
        )

    def _weight(self, role: int) -> float:
        """Return a slot's mean prose length on this host, discounted by its share of boilerplate on this page."""
        stats = self.template.get(role)
        return self.own_by_role[role] * (
            stats.prose / max(self.with_fixed[role], 1) if stats and stats.prose else 1
        )

    def _filled(self, element: Element) -> list[Element]:
        return [child for child in element.children if child in self.n_runs]

    def _body_within(self, node: Element) -> Element | None:
        """Return the child that contains the article body, if any. Ties go to the first child."""
        if node.tag == "article" or not (children := self._filled(node)):
            return None
        role_counts = Counter(child.role for child in children)
        total_weight = max(
            sum(map(self._weight, role_counts))
            + self.own[node]
            - sum(self.own[child] for child in children),
            1,
        )
        shares = {child: self._weight(child.role) / total_weight for child in children}

        def get_priority(child: Element) -> int:
            if child in self.marked and child in self.titled:
                return 2
            has_markup_hint = (
                child in self.marked or self.n_runs[child] > self.titled[child] > 0
            )
            return int(has_markup_hint and shares[child] >= _TITLED_SHARE)

        best = max(
            children,
            key=lambda child: (get_priority(child), shares[child], self.own[child]),
        )
        is_confident = get_priority(best) > 0
        has_paragraphs = any(
            child.tag in PROSE_TAGS and child.tag != "h1" for child in children
        )
        if has_paragraphs and (
            any(child.tag == "h1" for child in children)
            or (node.parent and not is_confident)
        ):
            return None
        is_slot = (
            best.tag not in PROSE_TAGS
            and role_counts[best.role] == 1
            and (best.words or self.n_runs[best] > 1)
        )
        contains_body = (is_slot or best in self.marked) and (
            is_confident or shares[best] >= _MAIN_SHARE
        )
        return (
            best
            if contains_body and best.tag != "header" and not best.is_header
            else None
        )

    def article(self) -> set[Element]:
        """Return the body's elements, plus the title, lead and other sections that branch off the path down to it.

        If the title and body have no common ancestor smaller than the whole page, only sections are added, because
        layout columns are hard to tell apart.
        """
        run_counts = self.page.totals(Counter(run.element for run in self.page.runs))
        node, related, is_under_title, is_enclosed = (
            self.page.elements[0],
            set(),
            False,
            False,
        )
        while body := self._body_within(node):
            children = self._filled(node)
            if body not in self.titled:
                titles = {
                    e
                    for child in children
                    for e in (child, *self._filled(child))
                    if e.tag == "h1"
                }
                related |= titles
                is_under_title |= bool(titles) or node.tag == "main"
                is_enclosed |= node.tag == "main" or (
                    bool(titles) and run_counts[node] < len(self.page.runs)
                )
            if is_under_title and body not in self.marked:
                leads = {
                    e
                    for e in children[: children.index(body)]
                    if self.own[e] >= _LEAD_CHARS and not e.is_byline
                }
                prose_elements = leads | {
                    e
                    for e in children
                    if any(inner.tag in PROSE_TAGS for inner in self._filled(e))
                }
                related |= {
                    e
                    for e in prose_elements - {body}
                    if is_enclosed or e.tag in ("header", "section")
                }
            node = body
        return _get_subtree_elements(self.page, {node, *related})


def _is_article_paragraph(element: Element) -> bool:
    """Check for a plain paragraph directly inside an ``<article>``, which is content even if every page repeats it."""
    return (
        element.is_plain
        and element.tag in PROSE_TAGS
        and element.parent.tag == "article"
    )


def extract_page_text(html: str, template: dict[int, _TemplateToken]) -> str:
    """Extract the text of a page's article slots, excluding the boilerplate from its host's template."""
    page = Page(html, template)
    chars, link_chars = _count_chars_by_role(page.runs)

    def is_lead(element: Element) -> bool:
        in_template_or_article = (
            element.role in template or element.parent.parent.tag in ("article", "main")
        )
        return element.tag == "p" and in_template_or_article and not element.is_byline

    def is_content(element: Element) -> bool:
        if element.is_furniture:
            return False
        if (
            element.is_header
            and element.tag not in HEADING_TAGS
            and not (element.parent.parent and is_lead(element))
        ):
            return False
        if element.tag == "h1" or _is_article_paragraph(element):
            return True
        stats = template.get(element.role)
        return (
            stats.link_share
            if stats
            else link_chars[element.role] / chars[element.role]
        ) <= _LINK_DENSITY_THRESHOLD

    def is_content_run(run: Run | None) -> bool:
        is_plain_prose = (
            run is not None and run.element.is_plain and run.element.tag in PROSE_TAGS
        )
        return (
            run is not None
            and (run.token not in template or is_plain_prose)
            and is_content(run.element)
        )

    def is_subheading(run: Run, next_run: Run | None) -> bool:
        """Check for a heading that introduces content. It is kept even if it appears on every page, like "Usage"."""
        is_heading = (
            run.element.tag in HEADING_TAGS
            and run.element.tag != "h1"
            and is_content(run.element)
        )
        return (
            is_heading
            and is_content_run(next_run)
            and next_run.element.tag not in HEADING_TAGS
        )

    content_runs = [
        run
        for run, next_run in pairwise([*page.runs, None])
        if is_content_run(run) or is_subheading(run, next_run)
    ]
    content_runs = _drop_trailing_records(page, content_runs, template)
    article_elements = _ContentSlots(page, content_runs, template).article()
    return " ".join(run.text for run in content_runs if run.element in article_elements)


def _extract_text_batch(
    families: pa.Array, pages: pa.Array, templates: pa.Array
) -> pa.Array:
    parsed_templates = _map_cached_by_family(
        families,
        templates,
        lambda entries: {entry["token"]: _TemplateToken(**entry) for entry in entries},
    )
    texts = (
        extract_page_text(html.as_py() or "", template)
        for html, template in zip(pages, parsed_templates, strict=True)
    )
    return pa.array(texts, pa.string())


def parse_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*]|[^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def _with_host_and_layout(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``host``, valid UTF-8 ``html`` and ``layout``, a hash of the host and distinct structural tags and classes."""
    cleaned_df = pages.select(
        *extra_cols,
        parse_host("url").alias("host"),
        make_valid_utf8("html").alias("html"),
    )
    layout_tags = sort_array(
        array_distinct(regexp_extract_all("html", lit(_LAYOUT_TAG_PATTERN), 0))
    )
    return cleaned_df.withColumn("layout", xxhash64("host", layout_tags))


def compute_token_classes(summaries: DataFrame) -> DataFrame:
    """Compute ``support``, statistics and an occurrence vector hash (``whole``) per ``family`` and ``token``.

    The hash is an XOR of per-page hashes, so no single task has to process all pages of a host.
    """
    tokens = summaries.selectExpr("family", "page", "inline(tokens)")
    return tokens.groupBy("family", "token", "element").agg(
        expr("count(*) AS support"),
        expr("bit_xor(xxhash64(page, n)) AS whole"),
        expr("avg(prose) AS prose"),
        expr("max(n) > 1 AS repeats"),
        expr("sum(link_chars) / greatest(sum(chars), 1) AS link_share"),
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each distinct ``page`` of a ``host`` and ``layout``, with its ``sequence`` and counts of its ``tokens``."""
    return (
        _with_host_and_layout(pages)
        .dropna(subset=["host", "html"])
        .select(
            "host",
            "layout",
            make_text_udf(_summarize_batch, _PAGE_SUMMARY_SCHEMA)("html").alias(
                "summary"
            ),
        )
        .selectExpr(
            "host", "layout", "xxhash64(layout, summary.sequence) AS page", "summary.*"
        )
        .dropDuplicates(["page"])
    )


def _assign_layout_families(
    summaries: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each ``layout`` with its ``n_pages`` and ``family``, the group of layouts that share a template.

    A layout belongs to its host's family by default. It gets its own family if it has enough pages for a template but
    too small a share of the host's pages for its tokens to be frequent.
    """
    layout_counts = summaries.groupBy("host", "layout").agg(expr("count(*) AS n_pages"))
    is_rare = f"n_pages >= {min_pages} AND n_pages < {2 * min_share} * count"
    with_host_counts = lookup(
        layout_counts, summaries.groupBy("host").count(), "host", "inner"
    )
    return with_host_counts.selectExpr(
        "layout", "n_pages", f"IF({is_rare}, layout, xxhash64(host)) AS family"
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer templates, returning the ``family`` and template tokens (``parts``) of each ``layout`` that has one.

    A token is frequent if it occurs in at least ``min_pages`` of a family's distinct pages and in at least
    ``min_share`` of them. This bounds a template at ``1 / min_share`` times the mean page size, regardless of how many
    pages and layouts the host has.
    """
    page_summaries = materialize_compressed(summarize_pages(pages))
    families = materialize_compressed(
        _assign_layout_families(page_summaries, min_pages, min_share)
    )
    summaries = lookup(page_summaries, families, "layout", "inner")
    family_sizes = families.groupBy("family").agg(F.sum("n_pages").alias("n_pages"))
    candidates = materialize_compressed(
        lookup(
            compute_token_classes(summaries).filter(col("support") >= min_pages),
            family_sizes,
            "family",
            "inner",
        )
        .filter(col("support") >= min_share * col("n_pages"))
        .withColumn("split", xxhash64("whole", "element"))
        .groupBy("family")
        .agg(
            expr(
                "collect_list(struct(token, element, whole, split, prose, link_share, repeats)) AS candidates"
            )
        )
    )

    order_hashes = arrow_udf(
        _hash_class_orders_batch, "array<struct<name: long, pattern: long>>"
    )("family", "sequence", "candidates")
    valid_classes = (
        lookup(summaries, candidates, "family", "inner")
        .select("family", inline(order_hashes))
        .groupBy("family", "name")
        .agg(expr("min(pattern) = max(pattern) AND min(pattern) <> 0 AS is_valid"))
        .filter("is_valid")
        .groupBy("family")
        .agg(collect_list("name").alias("valid"))
    )
    parts_expr = """transform(filter(candidates, c -> array_contains(valid, c.whole) OR array_contains(valid, c.split)),
                         c -> struct(c.token, c.prose, c.link_share, c.repeats)) AS parts"""
    family_templates = candidates.join(valid_classes, "family").selectExpr(
        "family", parts_expr
    )
    templates = materialize_compressed(
        lookup(families.drop("n_pages"), family_templates, "family", "inner")
    )
    release(page_summaries, families, candidates)
    return templates


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, with entities decoded and spaces collapsed.

    Pages are never truncated. The text is empty if the page is null or has no article. If two slots have equal weight,
    the first is the article. A page whose ``url`` has no host, or whose layout has no template, is extracted using only
    its own content. All rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    passthrough_cols = struct(
        *[pages[f"`{name}`"] for name in pages.drop("html", "text").columns]
    )
    text = arrow_udf(_extract_text_batch, "string")("family", "html", "parts")
    return lookup(
        _with_host_and_layout(pages, passthrough_cols.alias("others")),
        templates,
        "layout",
    ).select("others.*", text.alias("text"))
