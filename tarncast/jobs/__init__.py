"""Rerunnable batch jobs that read the input tables and write their results to an output directory."""
