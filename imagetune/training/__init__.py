"""The distributed training loop."""
