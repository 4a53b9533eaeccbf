"""Operators that turn a text corpus into training data for language models. See the README in this directory."""

from docketmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
