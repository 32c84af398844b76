"""Main text of web pages, through the template that the pages of a host share.

Tokens of a page are its containers and its texts, each told apart by the path
of containers above it.  Tokens that occur equally often on every page of a
host form an equivalence class.  Classes whose tokens nest make up the host's
template; what its places hold beyond the template's own text is extracted.
Paragraphs of the main text stay even if every page repeats them, unless they
stand in an element whose name leaves open whether it is part of the article.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.html_blocks import PARAGRAPHS, Block, page_blocks
from farebox.llm.storage import values, written

#: Share of a host's pages on which a token of its template must occur.
TEMPLATE_SHARE = 0.5
#: Pages a host needs before text that all of them repeat counts as its template's.
TEMPLATE_PAGES = 5
#: Share of the text that the container of the main text must hold.
MAIN_SHARE = 0.7
_HELD_TOKENS = 200_000


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by an empty line.  Text is empty if the page is null,
    has no text, or none outside menus, notices and the like.  Pages without
    a host share a template of their own.  Repeated rows keep a row each;
    other columns are ignored.  An empty table gives no rows.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit("")).alias("host"))
    # Templates are written, so Spark knows their size and need not shuffle the pages.
    templates = written(host_templates(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_ids, urls, html, mains, fixed = batch.columns
            texts = [
                "\n\n".join(main_blocks(page_blocks(page), main, frozenset(own or ())))
                for page, main, own in zip(*map(values, (html, mains, fixed)), strict=True)
            ]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch([page_ids, urls, pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    return pages.join(templates, "host", "left").select("page_id", "url", "html", "main", "fixed").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def host_templates(pages: DataFrame) -> DataFrame:
    """Per ``host``: the path of the container that holds its ``main`` text, and its template's ``fixed`` texts as numbers.

    An occurrence vector is kept as a 64-bit sum over pages, so a host of any
    size takes part by a row per token and task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for batch in batches:
            for page_id, html, host in zip(*map(values, batch.columns), strict=True):
                vectors: dict[int, int] = {}
                for token, (times, chars) in page_tokens(page_blocks(html)).items():
                    vector = vectors.get(times)
                    if vector is None:
                        vector = vectors[times] = _number(f"{page_id} {times}")
                    row = held[host, token]
                    row[0] ^= vector
                    row[1] += 1
                    row[2] += times
                    row[3] += chars
                if len(held) >= _HELD_TOKENS:
                    yield _token_rows(held)
                    held.clear()
        yield _token_rows(held)

    tokens = (
        pages.select("page_id", "html", "host").mapInArrow(count, "host string, token string, vector long, pages long, times long, chars long")
        .groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), *(F.sum(c).alias(c) for c in ("pages", "times", "chars")))
    )
    sizes = tokens.where("token = ''").select("host", F.col("pages").alias("host_pages"))
    frequent = tokens.where("token <> ''").join(sizes, "host").where(
        (F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages")) & (~F.contains("token", F.lit("#")) | (F.col("pages") >= TEMPLATE_PAGES))
    )
    return frequent.groupBy("host").applyInPandas(_deduce, "host string, main string, fixed array<long>")


def _token_rows(held: dict[tuple[str, str], list[int]]) -> pa.RecordBatch:
    hosts, tokens = zip(*held, strict=True) if held else ((), ())
    numbers = zip(*held.values(), strict=True) if held else ((),) * 4
    return pa.record_batch(
        [pa.array(hosts, pa.string()), pa.array(tokens, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
        ["host", "token", "vector", "pages", "times", "chars"],
    )


def page_tokens(blocks: list[Block]) -> dict[str, tuple[int, int]]:
    """Each token of a page with how often it occurs and how much text it holds.

    A container is named by its path, a text by its path and a number made
    from it; the empty token stands for the page.  Only what may belong to
    an article counts as text held.
    """
    chars: Counter[str] = Counter()
    for path, own in _own_chars(blocks).items():
        while path:
            chars[path] += own
            path = path.rpartition("/")[0]
    tokens = {path: (1, held) for path, held in chars.items()}
    for token, times in Counter(f"{b.path}#{_number(b.text)}" for b in blocks if not b.surrounds).items():
        tokens[token] = (times, 0)
    tokens[""] = (1, 0)
    return tokens


def _own_chars(blocks: list[Block]) -> Counter[str]:
    own: Counter[str] = Counter()
    for block in blocks:
        own[block.path] += 0 if block.surrounds else len(block.text)
    return own


def _deduce(tokens: pd.DataFrame) -> pd.DataFrame:
    """One host's template from its frequent tokens."""
    containers: dict[str, int] = {}
    fixed: list[int] = []
    for _, own in tokens.groupby(["vector", "pages", "times"]):
        paths = {token for token in own["token"] if "#" not in token}
        containers |= dict(zip(own["token"], own["chars"], strict=True)) if paths else {}
        # A text belongs to the class if the class also has a container around it: only then do they nest.
        texts = [token.rpartition("#") for token in own["token"] if "#" in token]
        fixed += [int(number) for path, _, number in texts if any(_within(path, p) for p in paths)]
    main = main_container({path: chars for path, chars in containers.items() if "#" not in path})
    return pd.DataFrame({"host": [tokens["host"].iloc[0]], "main": [main], "fixed": [sorted(set(fixed))]})


def main_container(chars: dict[str, int]) -> str | None:
    """The innermost container with most of the text; an article or main element goes before others."""
    total = max(chars.values(), default=0)
    full = [path for path, held in chars.items() if held and held >= MAIN_SHARE * total]
    marked = [path for path in full if path.rpartition("/")[2].split(".")[0] in ("article", "main")]
    return max(marked or full, key=lambda path: (path.count("/"), path), default=None)


def main_blocks(blocks: list[Block], main: str | None, fixed: frozenset[int]) -> list[str]:
    """Texts of the blocks, without what surrounds an article or belongs to the template.

    In the main container, only text outside paragraphs can belong to the template.

    A page that lacks the host's main container is judged by its own.
    """
    own = [block for block in blocks if not block.surrounds]
    if main is None or not any(_within(block.path, main) for block in own):
        main = main_container({token: chars for token, (_, chars) in page_tokens(blocks).items() if token and "#" not in token})
    return [
        block.text for block in own
        if (block.element in PARAGRAPHS and not block.unsure and (main is None or _within(block.path, main))) or _number(block.text) not in fixed
    ]


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")
