"""A study of whether home segments explain the error in home value estimates."""
