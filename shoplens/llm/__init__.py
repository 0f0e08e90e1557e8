"""Operators that turn raw pages, texts, chats and vectors into training data."""
