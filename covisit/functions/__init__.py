"""Column expressions shared by the batch and streaming jobs."""
from covisit.functions.query_string import query_param
from covisit.functions.render import java_double_text

__all__ = ["query_param", "java_double_text"]
