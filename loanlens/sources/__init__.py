"""Readers and writers: the raw intake, stage tables, snapshots, prediction logs."""
