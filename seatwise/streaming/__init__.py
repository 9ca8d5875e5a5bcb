"""Structured Streaming forms of the jobs: each reads its table as a file
stream, keeps progress and state in a checkpoint under the shared checkpoint
folder, and converges to the batch result once its input is complete."""
