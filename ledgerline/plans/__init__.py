"""Composed jobs: the batch pipeline, its zone-writing stages and the
named queries over the input tables."""
