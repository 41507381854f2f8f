"""Operators that prepare documents, chats, pages and embeddings for training language models."""
