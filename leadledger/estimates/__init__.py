"""Approximate metrics from mergeable sketches, used where exact results would shuffle every customer or value."""
