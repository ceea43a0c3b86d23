from lakelearn.cli import main

main()
