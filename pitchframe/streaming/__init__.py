"""Structured Streaming jobs. Each resumes from its checkpoint on restart."""
