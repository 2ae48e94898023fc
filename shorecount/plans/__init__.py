"""End-to-end jobs and the steps that load their inputs.

Each job takes its ``Inputs`` and an output directory, publishes its tables there, and returns the
main one. Any job can be safely rerun after an interruption.
"""
