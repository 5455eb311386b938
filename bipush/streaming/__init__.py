"""Structured Streaming support: the publishing sink and its upstream stateful operators."""
