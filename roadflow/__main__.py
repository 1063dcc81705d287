from roadflow.cli import main

main()
