"""``DataFrame -> DataFrame`` building blocks. Column names are arguments, with the
export's names as defaults; none of these read or write storage."""
