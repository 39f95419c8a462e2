"""Structured Streaming forms of the collector, the controller and the reports.

Each query reads landed message files as a stream and does its work in
``foreachBatch``, keyed by the micro-batch id, so that a replayed micro-batch
changes no stored table and a restart from the checkpoint resumes where the
query stopped. By default a query runs until the landed input is consumed
(``availableNow``); pass ``processing_time`` to keep it running.
"""
