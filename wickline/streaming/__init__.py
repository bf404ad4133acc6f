"""Structured Streaming services. Each resumes from its checkpoint directory on restart."""
