"""Parse a web page into leaf text blocks and encode each block as a feature vector.

Like a browser, the parser tolerates unclosed and unmatched tags. It runs in time linear in the
page size, regardless of nesting depth.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Matches a comment, a non-text element, a tag with its attributes, or a declaration.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1(?:\s[^<>]*)?>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
NAMES = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""")
HIDDEN = re.compile(
    r"""(?i)^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# Matches the attributes of an <a> that is an anchor target (name or id, no href), not a link.
ANCHOR_TARGET = re.compile(r"(?is)(?!.*\shref\s*=).*\s(?:name|id)\s*=")

# Modifier classes such as has-sidebar or tag-cookies do not indicate the element's own role.
MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)-[\w-]+")

# Numeric character references with more digits than any valid code point.
HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Block-level elements (which start a new text block), headings, and void elements.
BLOCK_TAGS = """address article aside blockquote button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p
    pre section summary table td th tr ul""".split()
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements left out of the tag path, non-prose elements, and those implicitly closed by a sibling.
PAGE_TAGS = frozenset(["html", "head", "body"])
SKIPPED_TAGS = frozenset(["svg", "select", "canvas", "video", "audio", "object"])
SIBLING_TAGS = frozenset(["li", "dt", "dd", "td", "th"])

# Page section roles, with the tags and the class, id and role keywords that indicate each one.
# Order matters: an element is assigned the first role that matches.
ROLES = {
    "comments": "comment comments commentlist reply replies respond discussion disqus",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal disclaimer paywall",
    "form": "form button search newsletter subscribe signup login",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager share social tags",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner topbar logo",
    "content": "article main content post entry story",
}
ROLE_OF_WORD = {
    word: role for role, words in enumerate(ROLES.values()) for word in words.split()
}

# ROLES keywords that also match as a suffix, as in rightsidebar or topnav.
ROLE_SUFFIX = re.compile("(?:comments|content|footer|header|menu|nav|sidebar)$")

# Boilerplate phrases that identify the role of a short block, even without any markup.
BOILERPLATE_PHRASES = {
    "comments": ["comments", "responses", "leave a reply", "says:", "wrote:"],
    "advert": ["advertisement", "sponsored"],
    "notice": ["use cookies", "uses cookies", "privacy policy", "enable javascript"],
    "form": ["subscribe", "newsletter", "sign up"],
    "footer": ["©", "copyright", "all rights reserved", "powered by"],
}
SHORT_BLOCK_CHARS = 200
CATEGORY_OF_PHRASE = {
    phrase: i
    for i, phrases in enumerate(BOILERPLATE_PHRASES.values())
    for phrase in phrases
}
BOILERPLATE_PATTERN = re.compile("|".join(CATEGORY_OF_PHRASE))

CONTENT = 1 << list(ROLES).index("content")
TAG_BIT = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}

WORD_BUCKETS = 64
PATH_BITS = 2 * len(BLOCK_TAGS) + 2 * len(ROLES)
MEASURES = 7
VECTOR_SIZE = PATH_BITS + MEASURES + len(BOILERPLATE_PHRASES) + WORD_BUCKETS


class Path(NamedTuple):
    """The state of an open element and its ancestors, with tags and roles stored as bitmasks."""

    tag: str = ""
    tags: int = 0
    block_tag: int = 0
    roles: int = 0
    inner_role: int = 0
    depth: int = 0
    block_level: int = 0
    in_link: bool = False
    unread: bool = False


class Block(NamedTuple):
    """A leaf text block. ``shared_depth`` counts the ancestors shared with the previous block."""

    text: str
    path: Path
    link_share: float
    shared_depth: int


def read_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """A row per block: its tag path, a few measures, its stock phrases and its hashed words."""
    vectors = np.zeros((len(blocks), VECTOR_SIZE), dtype=np.float32)
    if not blocks:
        return vectors
    path_bytes = b"".join(
        _encode_path(block.path).to_bytes(16, "little") for block in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8), bitorder="little")
    vectors[:, :PATH_BITS] = path_bits.reshape(len(blocks), -1)[:, :PATH_BITS]

    word_counts = np.array([block.text.count(" ") + 1 for block in blocks])
    depths, shared_depths = np.array(
        [(block.path.depth, block.shared_depth) for block in blocks]
    ).T
    has_content_markup = any(block.path.roles == CONTENT for block in blocks)
    vectors[:, PATH_BITS : PATH_BITS + MEASURES] = np.column_stack(
        [
            np.log(word_counts.clip(max=60)) / 2,
            [block.link_share for block in blocks],
            [block.text[-1] in ".!?。" for block in blocks],
            ["©" in block.text for block in blocks],
            [has_content_markup and not block.path.roles & CONTENT for block in blocks],
            (depths - shared_depths).clip(max=3) / 2,
            (np.append(0, depths[:-1]) - shared_depths).clip(max=3) / 2,
        ]
    )

    for block, phrase_flags in zip(
        blocks, vectors[:, PATH_BITS + MEASURES : -WORD_BUCKETS]
    ):
        if len(block.text) <= SHORT_BLOCK_CHARS:
            for phrase in BOILERPLATE_PATTERN.findall(block.text.lower()):
                phrase_flags[CATEGORY_OF_PHRASE[phrase]] = 1

    words = " ".join(block.text for block in blocks).encode().lower().split(b" ")
    buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS
    flat_index = np.repeat(np.arange(len(blocks)), word_counts) * WORD_BUCKETS + buckets
    counts = np.bincount(flat_index, minlength=len(blocks) * WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    vectors[:, -WORD_BUCKETS:] = counts / (word_counts[:, None] + 2)
    return vectors


def _encode_path(path: Path) -> int:
    tag_bits = path.tags << len(BLOCK_TAGS) | path.block_tag
    return (tag_bits << len(ROLES) | path.roles) << len(ROLES) | path.inner_role


def _infer_role(tag: str, attributes: str) -> int:
    words = [tag]
    for attribute, value in NAMES.findall(attributes):
        # Skip heading ids: they are generated from the heading text and do not indicate a role.
        if tag not in HEADING_TAGS or attribute.lower() != "id":
            for word in map(
                str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", MODIFIER.sub("", value))
            ):
                words += [word, *ROLE_SUFFIX.findall(word)]
    roles = [ROLE_OF_WORD[word] for word in words if word in ROLE_OF_WORD]
    return 1 << min(roles) if roles else 0


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack, self._open = [Path()], Counter()
        self._parts: list[str] = []
        self._longest = (0, Path())
        self._linked = 0
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        path = self._stack[-1]
        if text and not path.unread:
            text = html.unescape(HUGE_REFERENCE.sub("�", text)) if "&" in text else text
            self._parts.append(text)
            self._linked += len(text) * path.in_link
            if (length := len(text.strip())) > self._longest[0]:
                self._longest = length, path

    def end_block(self) -> None:
        """Flush the current block, assigning it the path of its longest text fragment."""
        length, path = self._longest
        if length:
            raw = "".join(self._parts)
            link_density = min(1.0, self._linked / len(raw.strip()))
            self.blocks.append(
                Block(" ".join(raw.split()), path, link_density, self._shared_depth)
            )
            self._shared_depth = path.depth
        self._parts, self._longest, self._linked = [], (0, path), 0

    def open(self, tag: str, attributes: str) -> None:
        tag_bit = TAG_BIT.get(tag, 0)
        if tag_bit:
            self.end_block()
            for auto_close_tags in (
                ("p",),
                SIBLING_TAGS if tag in SIBLING_TAGS else (),
            ):
                enclosing_tag = self._stack[self._stack[-1].block_level].tag
                if enclosing_tag in auto_close_tags:
                    self.close(enclosing_tag)
        elif tag == "br":
            self.add_text(" ")
        is_self_closing = (
            tag in VOID_TAGS or tag in SKIPPED_TAGS and attributes.endswith("/")
        )
        if is_self_closing or tag in PAGE_TAGS:
            return
        parent = self._stack[-1]
        role = _infer_role(tag, attributes)
        self._stack.append(
            Path(
                tag,
                parent.tags | tag_bit,
                tag_bit or parent.block_tag,
                parent.roles | role,
                role or parent.inner_role,
                parent.depth + bool(tag_bit),
                len(self._stack) if tag_bit else parent.block_level,
                parent.in_link or (tag == "a" and not ANCHOR_TARGET.match(attributes)),
                parent.unread or tag in SKIPPED_TAGS or bool(HIDDEN.search(attributes)),
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in TAG_BIT:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag in TAG_BIT:
                self.end_block()
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)
