"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host are merged into one tree: corresponding elements map to the same node if their parents do and
those parents have the same child layout (style). Node importance combines two entropies over the host's pages. The
presentation score increases with style variation. Each content block is weighted by ``exp(-H)``, where ``H`` is the
entropy of its distribution across pages, which also detects ads that rotate among many texts. Link text has zero
weight. Branches that score well below their site are removed as boilerplate, however few pages contain them. Blocks
found only on copies of one page keep their full weight, so duplicate pages are not mistaken for boilerplate.

Template detection is unreliable with few pages, and user comments vary as much as articles do. Elements that the
markup identifies as boilerplate are therefore also removed, and declared main content is never removed entirely.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tidepeg.llm.documents import quoted_col, stage_and_release_shuffle
from tidepeg.llm.dom import Block, Branch, Page, Role
from tidepeg.llm.tasks import map_slices, sliced_udf
from tidepeg.operators.joins import lookup_join

# Weight of the presentation score in a node's importance. The content score gets the remainder.
_PRESENTATION_WEIGHT = 0.1
# More deeply nested elements are scored as part of their ancestor at this depth.
_MAX_TREE_DEPTH = 48


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning branches whose importance is below ``threshold`` times their site's importance.

    If ``trust_markup`` is false, only the style tree determines what is removed.
    """

    threshold: float = 0.6
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract the main content of each full page into a ``text`` column, overwriting any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null or empty HTML gives an empty string. A page without a host is treated as its own site, and duplicate
    pages are counted separately. Empty input gives empty output.
    """
    is_boilerplate = col("importance") < pruning.threshold * col("site_importance")
    with stage_and_release_shuffle(
        _extract_page_features(pages, url_col, html_col)
    ) as features:
        boilerplate_nodes = (
            _merge_page_trees(features.frame)
            .filter(is_boilerplate)
            .select("site", "node")
        )
        branch_id = explode(array("node", bitwise_not("node"))).alias("node")
        branches = features.frame.filter("lineage is not null").select(
            "site", "page", branch_id
        )
        pruned = lookup_join(branches, boilerplate_nodes, ["site", "node"], "inner")
        pruned_by_page = stage_and_release_shuffle(
            pruned.groupBy("site", "page").agg(collect_set("node").alias("removed"))
        ).frame

    def extract(
        html_docs: pa.Array, sites: pa.Array, pruned_nodes: pa.Array
    ) -> pa.Array:
        rows = zip(
            html_docs.to_pylist(),
            sites.to_pylist(),
            pruned_nodes.to_pylist(),
            strict=True,
        )
        texts = [
            _SitePage(html, site).text(set(nodes or ()), pruning.trust_markup)
            for html, site, nodes in rows
        ]
        return pa.array(texts)

    keyed = pages.select(
        _site_key(url_col, html_col), _page_key(html_col), struct("*").alias("row")
    )
    joined = lookup_join(keyed, pruned_by_page.hint("shuffle_hash"), ["site", "page"])
    text = sliced_udf(extract, "string")(
        _to_valid_utf8(col("row")[html_col]), "site", "removed"
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in pages.columns if name.lower() != "text"
    ]
    return joined.select(*passthrough_cols, text.alias("text"))


def build_site_style_tree(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the ``importance`` (0 to 1) and ``pages`` count of each branch with text, plus the site-level values.

    Text directly inside a node forms its own branch, whose id is the bitwise complement of the node id.
    """
    return _merge_page_trees(_extract_page_features(pages, url_col, html_col))


def _extract_page_features(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    return map_slices(
        pages.select(
            _site_key(url_col, html_col),
            _page_key(html_col),
            _to_valid_utf8(quoted_col(html_col)).alias("text"),
        ),
        _extract_batch_features,
        "site long, page long, node long, lineage array<long>, feature long, chars long, plain_chars long",
    )


def _merge_page_trees(features: DataFrame) -> DataFrame:
    feature_stats = features.groupBy("site", "node", "lineage", "feature").agg(
        count("*").alias("pages"),
        (F.min("page") != F.max("page")).alias("spread"),
        F.sum("chars").alias("chars"),
        F.sum("plain_chars").alias("plain_chars"),
    )
    style_count = when(col("lineage").isNotNull(), col("pages"))
    entropy = log("pages")
    nodes = feature_stats.groupBy("site", "node").agg(
        F.max("lineage").alias("lineage"),
        F.sum(style_count).alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum(
            col("plain_chars") * when(col("spread"), exp(-entropy)).otherwise(1.0)
        ).alias("content"),
        (
            log(F.sum(style_count)) - F.sum(style_count * entropy) / F.sum(style_count)
        ).alias("style_entropy"),
    )
    nodes = stage_and_release_shuffle(nodes).frame

    site_page_counts = nodes.filter("node = site").select(
        "site", col("pages").alias("site_pages")
    )
    max_entropy = log(greatest("site_pages", lit(2)))
    presentation_score = col("chars") * col("style_entropy") / max_entropy
    contributions = lookup_join(nodes, site_page_counts, ["site"], "inner").withColumns(
        {
            "weighted": (1 - _PRESENTATION_WEIGHT) * col("content")
            + _PRESENTATION_WEIGHT * presentation_score,
            "node": explode(array_append("lineage", bitwise_not("node"))),
        }
    )
    branches = contributions.groupBy("site", "node", "site_pages").agg(
        F.max("pages").alias("pages"),
        F.round(try_divide(F.sum("weighted"), F.sum("chars")), 9).alias("importance"),
    )
    site_scores = branches.filter("node = site").select(
        "site", col("importance").alias("site_importance")
    )
    return lookup_join(
        branches.filter("importance is not null"), site_scores, ["site"], "inner"
    )


def _site_key(url_col: str, html_col: str) -> Column:
    host = regexp_extract(
        lower(quoted_col(url_col)),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)",
        1,
    )
    return xxhash64(coalesce(nullif(host, lit("")), quoted_col(html_col))).alias("site")


def _page_key(html_col: str) -> Column:
    return xxhash64(quoted_col(html_col)).alias("page")


def _to_valid_utf8(html: Column) -> Column:
    return make_valid_utf8(coalesce(html, lit("")))


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _extract_batch_features(batch: pa.RecordBatch) -> Iterator[list]:
    pages = zip(
        *(batch[name].to_pylist() for name in ("text", "site", "page")), strict=True
    )
    rows = [
        (site, page, *feature)
        for html, site, page in pages
        for feature in _SitePage(html, site).features()
    ]
    return map(list, zip(*rows, strict=True))


class _SitePage(Page):
    """A parsed page that maps each branch to its lineage: the path of node ids from the style tree root."""

    def __init__(self, html: str, site: int):
        super().__init__(html)
        self._styles = {
            branch: _hash("|".join(branch.style)) for branch in self.branches
        }
        self._lineages = {self.branches[0]: [site]}
        for branch in self.branches[1:]:
            parent_lineage = self._lineages[branch.parent]
            node = _hash(
                f"{parent_lineage[-1]} {self._styles[branch.parent]} {branch.place}"
            )
            self._lineages[branch] = (
                [*parent_lineage, node]
                if len(parent_lineage) < _MAX_TREE_DEPTH
                else parent_lineage
            )

    def features(self) -> Iterator[tuple]:
        """Yield each node's lineage and style hash, then the distinct text blocks per node with their lengths."""
        for branch, lineage in self._lineages.items():
            if lineage is not self._lineages.get(branch.parent):
                yield lineage[-1], lineage, self._styles[branch], 0, 0
        content_branches = self._under(
            {branch for branch in self.branches if branch.role is Role.CONTENT}
        )
        distinct_blocks = {
            (self._lineages[block.branch][-1], _hash(block.text)): block
            for block in self.blocks
        }
        for (node, feature), (branch, text, link_chars, _) in distinct_blocks.items():
            yield node, None, feature, len(text), len(text) - (
                0 if branch in content_branches else link_chars
            )

    def text(self, pruned_nodes: set[int], trust_markup: bool) -> str:
        """Return the page text that remains after removing ``pruned_nodes``."""
        blocks, protected = (
            self._declared_content() if trust_markup else (self.blocks, set())
        )
        candidates = [
            (branch, lineage[-1])
            for branch, lineage in self._lineages.items()
            if branch not in protected
        ]
        pruned_branches = self._under(
            {branch for branch, node in candidates if node in pruned_nodes}
        )
        pruned_branches.update(
            branch for branch, node in candidates if ~node in pruned_nodes
        )
        remaining_blocks = [
            block for block in blocks if block.branch not in pruned_branches
        ]
        # An article served at many URLs looks like boilerplate, so skip pruning if most declared content would be lost.
        skip_pruning = protected and 2 * _count_chars(remaining_blocks) < _count_chars(
            blocks
        )
        return "\n\n".join(
            block.text for block in (blocks if skip_pruning else remaining_blocks)
        )

    def _declared_content(self) -> tuple[list[Block], set[Branch]]:
        """Return the blocks not excluded by the markup, and the branches that contain the declared content."""
        content_roots = {
            branch for branch in self.branches if branch.role is Role.CONTENT
        }
        content_branches = self._under(content_roots)
        wrappers = self._wrappers()
        boilerplate = self._under(
            {
                branch
                for branch in self.branches
                if branch.role is Role.FURNITURE
                or (branch.role is Role.HINTED and branch not in wrappers)
                or (
                    branch.role is Role.HEADER
                    and branch not in wrappers
                    and branch not in content_branches
                )
            }
        )
        blocks = [block for block in self.blocks if block.branch not in boilerplate]
        content_blocks = [block for block in blocks if block.branch in content_branches]
        if any(block.headline for block in content_blocks) or 2 * _count_chars(
            content_blocks
        ) > _count_chars(blocks):
            return content_blocks, self._over(content_roots)
        return blocks, set()

    def _wrappers(self) -> set[Branch]:
        """Return branches with a headline and most of the text. Their CSS classes never mark them as boilerplate."""
        char_counts = Counter()
        for block in self.blocks:
            char_counts[block.branch] += (
                0 if block.headline else len(block.text) - block.link_chars
            )
        for branch in reversed(self.branches):
            char_counts[branch.parent] += char_counts[branch]
        headline_branches = self._over(
            {block.branch for block in self.blocks if block.headline}
        )
        return {
            branch
            for branch in headline_branches
            if 2 * char_counts[branch] > char_counts[self.branches[0]]
        }

    def _under(self, roots: set[Branch]) -> set[Branch]:
        descendants = set(roots)
        for branch in self.branches:
            if branch.parent in descendants:
                descendants.add(branch)
        return descendants

    def _over(self, start_branches: set[Branch]) -> set[Branch]:
        ancestors = set(start_branches)
        for branch in reversed(self.branches[1:]):
            if branch in ancestors:
                ancestors.add(branch.parent)
        return ancestors


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
