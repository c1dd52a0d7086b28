"""Tables maintained incrementally from numbered batches.

Applying a batch is idempotent, so an interrupted run is resumed by reapplying the same batch.
"""
