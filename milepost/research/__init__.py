"""Batch jobs for the research agent: prompts, tools, answers and notes."""
