"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes `(spark, input_dir, output_dir=None)`, processes new files in several micro-batches and
returns its output table. Rerunning it with the same folders resumes from its checkpoint. No job uses a
watermark, because corrections arrive months late and must still be applied. Static inputs, such as the
benchmark or the model, are read at the start of a run and apply to the rows that the run updates.
"""
