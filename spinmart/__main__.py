from spinmart.cli import main

main()
