"""Boilerplate signals from an HTML element's tag, classes and id. Callers make the final decision."""

from __future__ import annotations

import re
from typing import NamedTuple

# HINT is a weak signal that could also be an article topic, such as "related-work".
# CLAIM is a strong signal that only describes boilerplate.
HINT, CLAIM = 1, 2


def word_set(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of words."""
    return frozenset(text.split())


# Boilerplate keywords: unambiguous ones first, then those that could also be an article topic.
_BOILERPLATE_WORDS = word_set(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments disqus "
    "footer gdpr masthead modal nav navbar newsletter pager pagination popup promo replies reply "
    "sidebar signup sponsor sponsored subscribe toolbar widget"
)
_TOPIC_WORDS = word_set(
    "banner consent cookie cookies copyright discussion menu navigation notice related share "
    "sharing social"
)
_TOPIC_AND_HEADER_WORDS = _TOPIC_WORDS | word_set("head header topbar")
# Keywords that identify the article and its title.
_ARTICLE_WORDS = word_set("article entry page post story")
_TITLE_WORDS = word_set("head header headline title")
# Container and position keywords that do not change a name's meaning.
_LAYOUT_WORDS = _ARTICLE_WORDS | word_set(
    "area articles bar block body bottom box button buttons container content global inline inner "
    "item items js layout leaderboard left link links list main native outer panel posts "
    "primary reader right secondary section site slot sticky stories text thread top unit user "
    "wrap wrapper zone"
)

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# BEM element and modifier separators, as in "newsletter__button".
_COMPONENT_SUFFIX_PATTERN = re.compile("__|--")
# Classes that describe an element's state or topic, such as "has-sidebar", rather than its role.
_MODIFIER_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_]|comments[-_](?:open|closed)\b"
)


class BoilerplateEvidence(NamedTuple):
    """An element's boilerplate score (`weight`), matched keywords (`words`) and headline flag."""

    weight: int = 0
    words: frozenset[str] = frozenset()
    is_headline: bool = False


def _extract_head_word(name: str) -> str:
    """Return the last word before any BEM suffix, ignoring layout keywords and version markers."""
    words = map(
        str.lower, _WORD_PATTERN.findall(_COMPONENT_SUFFIX_PATTERN.split(name)[0])
    )
    return [
        "",
        *(word for word in words if len(word) > 1 and word not in _LAYOUT_WORDS),
    ][-1]


def score_element_names(
    tag: str, classes: str, element_id: str, in_landmark: bool
) -> BoilerplateEvidence:
    """Score an element by its strongest boilerplate signal. Headers only count outside landmarks.

    A boilerplate keyword is a strong signal when it is a name's head word, as in "blog-sidebar" but
    not "ad-free". A topic keyword is strong only when alone in a class or paired with another keyword,
    because ids and all names on section elements often just repeat a heading.
    """
    if tag == "form":
        return BoilerplateEvidence(CLAIM, frozenset([tag]))
    names = [(name, tag != "section") for name in classes.split()] + [
        (element_id, False),
        (tag, False),
    ]
    topic_words = _TOPIC_WORDS if in_landmark else _TOPIC_AND_HEADER_WORDS
    max_weight = 0
    matched_words = frozenset()
    is_headline = False
    for name, is_class in names:
        words = set(map(str.lower, _WORD_PATTERN.findall(name)))
        if words & _ARTICLE_WORDS and words & _TITLE_WORDS:
            words, is_headline = words - _TITLE_WORDS, True
        boilerplate_matches = _BOILERPLATE_WORDS & words
        topic_matches = topic_words & words
        if not (boilerplate_matches or topic_matches) or _MODIFIER_PATTERN.match(name):
            continue
        if words - _LAYOUT_WORDS == boilerplate_matches | topic_matches:
            is_strong = bool(boilerplate_matches) or len(topic_matches) + is_class > 1
        else:
            is_strong = (
                tag != "section" and _extract_head_word(name) in boilerplate_matches
            )
        max_weight = max(max_weight, CLAIM if is_strong else HINT)
        matched_words = matched_words | boilerplate_matches | topic_matches
    return BoilerplateEvidence(max_weight, matched_words, is_headline)
