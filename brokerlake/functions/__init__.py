"""Column expressions: text cleaning, number and date parsing, CSV tokenizing, row ids."""
